WITH members AS (SELECT * FROM {{bronze_compaction}} WHERE queueId IN (420, 440))
SELECT a.puuid AS puuid_a, b.puuid AS puuid_b, count(*) AS games,
       count(*) FILTER (a.win AND b.win) AS wins, wins / games * 100 AS win_rate
FROM members AS a JOIN members AS b USING (matchId, teamId)
WHERE a.puuid < b.puuid
GROUP BY a.puuid, b.puuid
HAVING games >= 2
