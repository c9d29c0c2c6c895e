WITH paused AS (
    SELECT *, gameCreation - lag(gameCreation) OVER (PARTITION BY puuid ORDER BY recency_rank DESC) AS pause
    FROM {{sort_by_recency}}
), opened AS (
    SELECT *, min(recency_rank) FILTER (pause IS NULL OR pause > 7200000)
                  OVER (PARTITION BY puuid ORDER BY recency_rank DESC) AS opener
    FROM paused
)
SELECT puuid, least(opener - recency_rank + 1, 5)::INT AS game_in_session, count(*) AS games,
       count(*) FILTER (win) / count(*) * 100 AS win_rate,
       (sum(kills) + sum(assists)) / if(sum(deaths) = 0, 1, sum(deaths)) AS kda
FROM opened
GROUP BY ALL
