WITH usable AS (
    SELECT 'account' AS endpoint, response_id FROM {{account_answers}}
    UNION ALL SELECT 'matchlist', response_id FROM {{usable_lists}}
    UNION ALL SELECT 'match', response_id FROM {{usable_matches}}
)
SELECT endpoint, response_id, asked_for, fetched_at, status,
       CASE WHEN status IS NULL THEN 'no_answer'
            WHEN status != 200 THEN 'http'
            WHEN json_valid(body) THEN 'wrong_shape'
            ELSE 'bad_json' END AS reason,
       body
FROM {{all_calls}} ANTI JOIN usable USING (endpoint, response_id)
