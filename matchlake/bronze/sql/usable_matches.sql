SELECT response_id, matchId, fetched_at, document,
       (document ->> '$.info.gameCreation')::BIGINT AS gameCreation,
       (document ->> '$.info.queueId')::BIGINT AS queueId,
       (document ->> '$.info.gameDuration')::BIGINT AS gameDuration,
       json_extract(document, '$.info.participants[*]') AS participants
FROM (SELECT *, try_cast(body AS JSON) AS document FROM match_responses WHERE status = 200)
WHERE gameCreation IS NOT NULL AND json_type(document, '$.info.participants') = 'ARRAY'
