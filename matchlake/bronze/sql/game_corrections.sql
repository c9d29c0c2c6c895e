WITH cells AS (
    SELECT *
    FROM (
        SELECT fetched_at, COLUMNS(* EXCLUDE (fetched_at, challenges, perks))::VARCHAR
        FROM bronze_matches
    )
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (puuid, matchId, fetched_at))))
)
SELECT puuid, matchId, column_name,
       first(cell ORDER BY fetched_at) AS old_value, last(cell ORDER BY fetched_at) AS new_value
FROM cells
GROUP BY puuid, matchId, column_name
HAVING old_value IS DISTINCT FROM new_value
