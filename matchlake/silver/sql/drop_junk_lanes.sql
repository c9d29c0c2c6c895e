SELECT puuid, matchId, fetched_at, lane FROM {{judged_rows}} WHERE verdict != 'junk_lane'
