SELECT puuid, matchId, fetched_at, gameCreation
FROM bronze_matches JOIN {{pending_check}} USING (puuid)
WHERE high_water IS NULL OR gameCreation > high_water
