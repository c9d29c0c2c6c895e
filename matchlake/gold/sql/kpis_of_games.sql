-- The KPIs of a relation named games, which the surrounding statement provides.
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY puuid ORDER BY gameCreation DESC, win, kills, deaths, assists, visionScore
    ) AS recency_rank
    FROM games
), figures AS (
    SELECT puuid, skipped, count(*) AS games,
           count(*) FILTER (win) / count(*) * 100 AS win_rate,
           (sum(kills) + sum(assists)) / if(sum(deaths) = 0, 1, sum(deaths)) AS kda,
           sum(visionScore) / count(*) AS vision
    FROM ranked JOIN (VALUES (0), (5)) AS skips (skipped) ON recency_rank > skipped
    GROUP BY puuid, skipped
)
SELECT puuid, overall.games,
       overall.win_rate, overall.win_rate - baseline.win_rate AS win_rate_delta,
       overall.kda, overall.kda - baseline.kda AS kda_delta,
       overall.vision, overall.vision - baseline.vision AS vision_delta
FROM (SELECT * FROM figures WHERE skipped = 0) AS overall
LEFT JOIN (SELECT * FROM figures WHERE skipped = 5) AS baseline USING (puuid)
