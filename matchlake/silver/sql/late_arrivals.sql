WITH arrived AS (
    SELECT puuid, gameCreation, min(fetched_at) AS fetched_at FROM {{clean_fetches}} GROUP BY ALL
)
SELECT (fetched_at::DATE - epoch_ms(gameCreation)::DATE)::INT AS days_late, count(*) AS games,
       count(*) FILTER (EXISTS (
           SELECT 1 FROM arrived AS newer
           WHERE newer.puuid = game.puuid AND newer.gameCreation > game.gameCreation
               AND newer.fetched_at < game.fetched_at
       )) AS overtaken
FROM arrived AS game
GROUP BY days_late
