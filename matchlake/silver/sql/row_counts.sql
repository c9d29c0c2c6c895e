SELECT 'bronze' AS layer, puuid, count(*) AS row_count FROM bronze_matches GROUP BY puuid
UNION ALL
SELECT 'silver', puuid, count(*) FROM {{silver_matches}} GROUP BY puuid
