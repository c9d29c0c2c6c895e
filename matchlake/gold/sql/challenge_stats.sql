SELECT championName, field.key AS metric, count(*) AS games,
       avg(field.value::DOUBLE) AS mean_value, max(field.value::DOUBLE) AS max_value
FROM (
    SELECT championName, try_cast(replace(challenges, '''', '"') AS JSON) AS metrics
    FROM {{bronze_compaction}}
    WHERE championName IS NOT NULL
), json_each(metrics) AS field
WHERE json_type(metrics) = 'OBJECT' AND field.type IN ('BIGINT', 'UBIGINT', 'DOUBLE')
GROUP BY ALL
