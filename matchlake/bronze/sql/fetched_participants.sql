SELECT response_id, matchId, seat, gameCreation, queueId, fetched_at, record,
       unnest(from_json(record, '{
           "puuid": "VARCHAR", "teamId": "BIGINT", "championName": "VARCHAR", "lane": "VARCHAR",
           "win": "BOOLEAN", "kills": "BIGINT", "deaths": "BIGINT", "assists": "BIGINT",
           "totalDamageDealtToChampions": "BIGINT", "goldEarned": "BIGINT", "visionScore": "BIGINT",
           "totalMinionsKilled": "BIGINT", "item0": "BIGINT", "item1": "BIGINT", "item2": "BIGINT",
           "item3": "BIGINT", "item4": "BIGINT", "item5": "BIGINT", "item6": "BIGINT",
           "pingCount": "BIGINT", "objectiveSteals": "BIGINT",
           "challenges": "VARCHAR", "perks": "VARCHAR", "styles": "VARCHAR"
       }'))
FROM (
    SELECT * EXCLUDE (document, participants),
           generate_subscripts(participants, 1)::INT AS seat, unnest(participants) AS record
    FROM {{usable_matches}}
)
