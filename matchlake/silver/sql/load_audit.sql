WITH loads (load_number, cut) AS (
    VALUES (1, TIMESTAMP '2024-03-01'), (2, TIMESTAMP '2024-05-01'), (3, NULL), (4, NULL)
), held AS (
    SELECT loads.load_number, puuid,
           count(*) FILTER (silver.load_number < loads.load_number) AS rows_before,
           count(*) FILTER (silver.load_number = loads.load_number) AS rows_added,
           max(gameCreation) FILTER (silver.load_number < loads.load_number) AS mark
    FROM loads JOIN {{silver_loads}} AS silver ON silver.load_number <= loads.load_number
    GROUP BY ALL
)
SELECT load_number, puuid,
       coalesce(max(rows_before), 0) AS rows_before,
       count(*) FILTER (mark IS NULL OR gameCreation > mark) AS rows_pending,
       coalesce(max(rows_added), 0) AS rows_added
FROM loads
JOIN bronze_matches ON cut IS NULL OR fetched_at < cut
LEFT JOIN held USING (load_number, puuid)
GROUP BY load_number, puuid
