SELECT puuid, gameName, tagLine
FROM {{resolved_requests}}
QUALIFY row_number() OVER (PARTITION BY puuid ORDER BY fetched_at DESC, response_id DESC) = 1
