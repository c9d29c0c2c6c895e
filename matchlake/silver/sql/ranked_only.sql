SELECT puuid, matchId, fetched_at, queueId FROM bronze_matches WHERE queueId IN (420, 440)
