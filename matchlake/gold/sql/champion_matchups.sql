WITH laners AS (
    SELECT * FROM {{explode_participants}}
    WHERE queueId IN (420, 440) AND lane IN ('TOP', 'JUNGLE', 'MIDDLE', 'BOTTOM') AND championName IS NOT NULL
)
SELECT lane, own.championName, rival.championName AS opponent, count(*) AS meetings,
       count(*) FILTER (own.win) / count(*) * 100 AS win_rate
FROM laners AS own JOIN laners AS rival USING (matchId, lane)
WHERE own.teamId != rival.teamId
GROUP BY ALL
