SELECT lists.response_id AS list_response_id, answers.response_id AS match_response_id, puuid, matchId,
       (epoch_us(answers.fetched_at) - epoch_us(lists.fetched_at)) / 1000000 AS lag_seconds
FROM (SELECT *, unnest(list_distinct(ids)) AS matchId FROM {{usable_lists}}) AS lists
JOIN match_responses AS answers USING (matchId)
WHERE status = 200 AND lag_seconds BETWEEN 0 AND 600
