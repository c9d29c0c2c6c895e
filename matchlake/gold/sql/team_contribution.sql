WITH seats AS (
    SELECT matchId, teamId, puuid, coalesce(kills, 0) AS kills, coalesce(assists, 0) AS assists,
           coalesce(totalDamageDealtToChampions, 0) AS damage, coalesce(goldEarned, 0) AS gold
    FROM {{explode_participants}}
    WHERE queueId IN (420, 440)
), teams AS (
    SELECT matchId, teamId, sum(kills) AS team_kills, sum(damage) AS team_damage, sum(gold) AS team_gold
    FROM seats
    GROUP BY ALL
)
SELECT puuid, count(*) AS games,
       sum(kills + assists) / nullif(sum(team_kills), 0) AS kill_participation,
       sum(damage) / nullif(sum(team_damage), 0) AS damage_share,
       sum(gold) / nullif(sum(team_gold), 0) AS gold_share
FROM seats JOIN teams USING (matchId, teamId)
WHERE puuid != 'BOT'
GROUP BY puuid
