SELECT puuid, lane, count(*) AS games,
       count(*) FILTER (win) / count(*) * 100 AS win_rate,
       (sum(kills) + sum(assists)) / if(sum(deaths) = 0, 1, sum(deaths)) AS kda,
       sum(visionScore) / count(*) AS vision,
       sum(totalDamageDealtToChampions) / count(*) AS mean_damage,
       sum(goldEarned) / count(*) AS mean_gold,
       sum(totalMinionsKilled) / count(*) AS mean_minions,
       lane IS NOT NULL
           AND row_number() OVER (PARTITION BY puuid, lane IS NULL ORDER BY count(*) DESC, lane) = 1
           AS is_main
FROM {{silver_matches}}
GROUP BY puuid, lane
