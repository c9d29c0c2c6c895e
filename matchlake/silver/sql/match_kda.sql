SELECT puuid, matchId, fetched_at,
       round_even((kills + assists) / if(deaths = 0, 1, deaths) * 100, 0) / 100 AS kda
FROM bronze_matches
