SELECT matchId, seat, gameCreation, queueId, puuid, teamId, championName, lane, win, kills, deaths,
       assists, totalDamageDealtToChampions, goldEarned, visionScore, totalMinionsKilled
FROM {{newest_participants}}
