WITH figures AS (
    SELECT puuid, gameCreation, win, count(*) OVER so_far AS game_number,
           sum(win::INT) OVER so_far / game_number * 100 AS win_rate,
           (sum(kills) OVER so_far + sum(assists) OVER so_far)
               / coalesce(nullif(sum(deaths) OVER so_far, 0), 1) AS kda,
           sum(visionScore) OVER so_far / game_number AS vision
    FROM {{sort_by_recency}}
    WINDOW so_far AS (PARTITION BY puuid ORDER BY recency_rank DESC)
)
SELECT puuid, game_number, gameCreation,
       win_rate, win_rate - lag(win_rate, 5) OVER history AS win_rate_delta,
       kda, kda - lag(kda, 5) OVER history AS kda_delta,
       vision, vision - lag(vision, 5) OVER history AS vision_delta,
       sum(win::INT) OVER (history ROWS 4 PRECEDING)::INT AS recent_wins
FROM figures
WINDOW history AS (PARTITION BY puuid ORDER BY game_number)
