WITH paused AS (
    SELECT *, gameCreation - lag(gameCreation) OVER (PARTITION BY puuid ORDER BY gameCreation) AS pause
    FROM {{streaming_new_games}}
), numbered AS (
    SELECT *, count(*) FILTER (pause > 7200000) OVER (PARTITION BY puuid ORDER BY gameCreation) AS sitting
    FROM paused
)
SELECT puuid, min(gameCreation) AS first_game, max(gameCreation) AS last_game, count(*) AS games
FROM numbered
GROUP BY puuid, sitting
