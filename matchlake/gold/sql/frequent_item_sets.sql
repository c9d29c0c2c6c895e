WITH builds AS (SELECT * FROM {{builds}}),
subsets AS (
    SELECT win, [code FOR code, slot IN items IF mask & (1 << (slot - 1)) != 0] AS chosen
    FROM (SELECT *, unnest(range(1, 1 << len(items))) AS mask FROM builds)
)
SELECT array_to_string(chosen, ',') AS item_set, len(chosen)::INT AS set_size, count(*) AS games,
       count(*) FILTER (win) / count(*) * 100 AS win_rate
FROM subsets
GROUP BY chosen
HAVING games * 100 >= (SELECT count(*) FROM builds)
