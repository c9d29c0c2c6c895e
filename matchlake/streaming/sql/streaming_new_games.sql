SELECT DISTINCT puuid, matchId, gameCreation FROM bronze_matches
