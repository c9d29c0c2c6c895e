SELECT response_id, seat, puuid, matchId, gameCreation, queueId, championName, lane, win, kills, deaths,
       assists, totalDamageDealtToChampions, goldEarned, visionScore, totalMinionsKilled
FROM {{fetched_participants}} SEMI JOIN stored_profiles USING (puuid)
