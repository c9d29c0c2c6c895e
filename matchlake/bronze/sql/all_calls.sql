SELECT 'account' AS endpoint, response_id, nick || '#' || tag AS asked_for, fetched_at, status, body
FROM account_responses
UNION ALL
SELECT 'matchlist', response_id, puuid, fetched_at, status, body FROM matchlist_responses
UNION ALL
SELECT 'match', response_id, matchId, fetched_at, status, body FROM match_responses
