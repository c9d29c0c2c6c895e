SELECT puuid, matchId, gameCreation, queueId, teamId, championName, lane, win, kills, deaths, assists,
       totalDamageDealtToChampions, goldEarned, visionScore, totalMinionsKilled,
       item0, item1, item2, item3, item4, item5, item6,
       pingCount, objectiveSteals, challenges, perks, fetched_at
FROM {{own_records}}
