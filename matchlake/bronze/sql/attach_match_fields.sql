SELECT puuid, seat, matchId, gameCreation, queueId, fetched_at FROM {{own_records}}
