WITH cells AS (
    SELECT *
    FROM (SELECT strftime(fetched_at, '%Y-%m') AS fetch_month, COLUMNS(*)::VARCHAR FROM bronze_matches)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (fetch_month))))
)
SELECT fetch_month, column_name, count(*) AS total_rows, count(*) - count(cell) AS null_rows,
       min(try_cast(cell AS BIGINT)) FILTER (column_type = 'BIGINT') AS min_value,
       max(try_cast(cell AS BIGINT)) FILTER (column_type = 'BIGINT') AS max_value
FROM cells JOIN (DESCRIBE bronze_matches) USING (column_name)
GROUP BY ALL
