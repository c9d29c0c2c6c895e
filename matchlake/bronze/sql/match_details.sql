SELECT matchId, response_id, gameCreation, queueId, gameDuration,
       len(participants)::INT AS participants, usable_responses
FROM {{newest_matches}}
