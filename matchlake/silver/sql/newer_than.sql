SELECT puuid, matchId, fetched_at, gameCreation FROM bronze_matches WHERE gameCreation > 0
