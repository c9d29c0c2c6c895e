WITH clean AS (SELECT * FROM {{clean_fetches}}),
after_first AS (
    SELECT DISTINCT * EXCLUDE (fetched_at), 1 AS load_number FROM clean WHERE fetched_at < '2024-03-01'
), after_second AS (
    SELECT * FROM after_first
    UNION ALL
    SELECT DISTINCT * EXCLUDE (fetched_at, mark), 2
    FROM clean
    LEFT JOIN (SELECT puuid, max(gameCreation) AS mark FROM after_first GROUP BY puuid) USING (puuid)
    WHERE fetched_at < '2024-05-01' AND (mark IS NULL OR gameCreation > mark)
)
SELECT * FROM after_second
UNION ALL
SELECT DISTINCT * EXCLUDE (fetched_at, mark), 3
FROM clean
LEFT JOIN (SELECT puuid, max(gameCreation) AS mark FROM after_second GROUP BY puuid) USING (puuid)
WHERE mark IS NULL OR gameCreation > mark
