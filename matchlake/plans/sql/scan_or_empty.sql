SELECT 'present' AS table_state, count(*) AS games, count(DISTINCT puuid) AS players FROM {{silver_matches}}
UNION ALL
SELECT 'missing', 0, 0
