WITH records AS (
    SELECT fetched_at, record FROM {{fetched_participants}} WHERE json_type(record) = 'OBJECT'
)
SELECT field.key AS column_name,
       count(*) FILTER (field.type != 'NULL') AS filled_rows,
       (SELECT count(*) FROM records) - filled_rows AS null_rows,
       min(fetched_at) FILTER (field.type != 'NULL') AS first_seen,
       max(fetched_at) FILTER (field.type != 'NULL') AS last_seen
FROM records, json_each(record) AS field
GROUP BY field.key
