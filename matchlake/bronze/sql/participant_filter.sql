SELECT puuid, matchId, seat, championName, lane, win FROM {{own_records}}
