SELECT response_id, puuid, fetched_at, from_json(try_cast(body AS JSON), '["VARCHAR"]') AS ids
FROM matchlist_responses
WHERE status = 200 AND json_type(try_cast(body AS JSON)) = 'ARRAY'
