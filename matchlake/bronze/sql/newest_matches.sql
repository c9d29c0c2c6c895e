SELECT *, count(*) OVER (PARTITION BY matchId) AS usable_responses
FROM {{usable_matches}}
QUALIFY row_number() OVER (PARTITION BY matchId ORDER BY fetched_at DESC, response_id DESC) = 1
