WITH newest AS (
    SELECT * FROM {{usable_lists}}
    QUALIFY row_number() OVER (PARTITION BY puuid ORDER BY fetched_at DESC, response_id DESC) = 1
)
SELECT * FROM (
    SELECT puuid, generate_subscripts(ids, 1)::INT AS list_position, unnest(ids) AS matchId FROM newest
)
WHERE matchId IS NOT NULL
