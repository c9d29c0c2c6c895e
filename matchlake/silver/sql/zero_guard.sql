SELECT puuid, matchId, fetched_at, if(deaths = 0, 1, deaths) AS divisor FROM bronze_matches
