SELECT puuid, gameCreation FROM bronze_matches
