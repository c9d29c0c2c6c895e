WITH stored AS (SELECT * FROM {{incremental_silver}}),
latest AS (SELECT * EXCLUDE (copies) FROM {{bronze_compaction}}),
games AS (WITH bronze_matches AS (SELECT * FROM latest) SELECT * FROM {{silver_matches}}),
changes AS (
    SELECT puuid, true AS is_removed FROM (SELECT * FROM stored EXCEPT SELECT * FROM games)
    UNION ALL
    SELECT puuid, false FROM (SELECT * FROM games EXCEPT SELECT * FROM stored)
),
affected AS (
    SELECT puuid, count(*) FILTER (is_removed) AS rows_removed,
           count(*) FILTER (NOT is_removed) AS rows_added
    FROM changes
    GROUP BY puuid
)
SELECT * REPLACE (coalesce(games, 0) AS games)
FROM affected LEFT JOIN {{kpis_of_games}} USING (puuid)
