WITH held AS (SELECT puuid, gameCreation FROM {{incremental_silver}})
SELECT * EXCLUDE (mark), mark - gameCreation AS behind_ms
FROM {{silver_matches}}
ANTI JOIN held USING (puuid, gameCreation)
LEFT JOIN (SELECT puuid, max(gameCreation) AS mark FROM held GROUP BY puuid) USING (puuid)
