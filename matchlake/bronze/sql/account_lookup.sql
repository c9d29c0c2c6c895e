WITH asked AS (
    SELECT nick, tag, count(*) FILTER (status = 404) AS denials FROM account_responses GROUP BY ALL
)
SELECT request_id,
       CASE WHEN NOT handles.is_valid THEN 'invalid'
            WHEN puuid IS NOT NULL THEN 'resolved'
            WHEN denials > 0 THEN 'not_found'
            WHEN denials = 0 THEN 'failed'
            ELSE 'not_asked' END AS outcome,
       puuid, gameName, tagLine
FROM {{split_handles}} AS handles
LEFT JOIN asked USING (nick, tag)
LEFT JOIN {{resolved_requests}} USING (request_id)
