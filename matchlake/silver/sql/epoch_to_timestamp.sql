SELECT puuid, matchId, fetched_at, epoch_ms(gameCreation) AS started_utc FROM bronze_matches
