SELECT *, count(*) OVER (PARTITION BY puuid, matchId) AS copies
FROM bronze_matches
QUALIFY row_number() OVER (PARTITION BY puuid, matchId ORDER BY fetched_at DESC) = 1
