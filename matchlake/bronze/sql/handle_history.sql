WITH sightings AS (
    SELECT *, (gameName, tagLine) IS DISTINCT FROM lag((gameName, tagLine)) OVER in_time AS is_change
    FROM {{account_answers}}
    WHERE gameName IS NOT NULL AND tagLine IS NOT NULL
    WINDOW in_time AS (PARTITION BY puuid ORDER BY fetched_at, response_id)
), numbered AS (
    SELECT *, sum(is_change::INT) OVER (PARTITION BY puuid ORDER BY fetched_at, response_id) AS run
    FROM sightings
)
SELECT puuid, run::INT AS handle_number, gameName, tagLine,
       min(fetched_at) AS valid_from,
       lead(min(fetched_at)) OVER (PARTITION BY puuid ORDER BY run) AS valid_to,
       count(*) AS observations
FROM numbered
GROUP BY puuid, run, gameName, tagLine
