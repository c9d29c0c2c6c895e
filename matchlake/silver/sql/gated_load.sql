WITH silver AS (SELECT * FROM {{silver_loads}}),
loads AS (SELECT range::INT AS load_number FROM range(1, 5)),
marks AS (
    SELECT loads.load_number, puuid, arg_max(fecha_local, gameCreation) AS mark_local
    FROM loads JOIN silver ON silver.load_number < loads.load_number
    GROUP BY ALL
),
shown AS (
    SELECT *, row_number() OVER (
        PARTITION BY load_number, puuid
        ORDER BY gameCreation DESC, win, kills, deaths, assists, visionScore,
                 championName NULLS FIRST, lane NULLS FIRST
    )::INT AS recency_rank
    FROM silver
    QUALIFY recency_rank <= 5
)
SELECT load_number, puuid IS NULL AS skipped, puuid, mark_local, recency_rank,
       fecha_local, championName, lane, win, kda
FROM loads LEFT JOIN shown USING (load_number) LEFT JOIN marks USING (load_number, puuid)
