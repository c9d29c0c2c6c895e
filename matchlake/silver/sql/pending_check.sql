WITH marks AS (
    SELECT puuid, count(*) AS silver_rows, max(gameCreation) AS high_water,
           arg_max(fecha_local, gameCreation) AS high_water_local
    FROM (SELECT DISTINCT * EXCLUDE (fetched_at) FROM {{clean_fetches}} WHERE fetched_at < '2024-05-01')
    GROUP BY puuid
)
SELECT puuid, count(*) AS bronze_rows, coalesce(max(silver_rows), 0) AS silver_rows,
       high_water, high_water_local,
       count(*) FILTER (high_water IS NULL OR gameCreation > high_water) AS pending_rows,
       pending_rows > 0 AS has_pending
FROM bronze_matches LEFT JOIN marks USING (puuid)
GROUP BY puuid, high_water, high_water_local
