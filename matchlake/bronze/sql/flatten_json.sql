WITH RECURSIVE nodes AS (
    SELECT matchId, NULL::VARCHAR AS column_name, document AS node FROM {{newest_matches}}
    UNION ALL
    SELECT matchId, concat_ws('.', column_name, child.key), child.value
    FROM nodes, json_each(node) AS child
    WHERE json_type(node) = 'OBJECT'
)
SELECT matchId, column_name,
       CASE json_type(node)
           WHEN 'ARRAY' THEN NULL
           WHEN 'DOUBLE' THEN rtrim(rtrim((node ->> '$')::DECIMAL(38, 18)::VARCHAR, '0'), '.')
           ELSE node ->> '$' END AS value_text,
       CASE WHEN json_type(node) = 'ARRAY' THEN json_array_length(node)::INT END AS elements
FROM nodes
WHERE json_type(node) NOT IN ('OBJECT', 'NULL')
