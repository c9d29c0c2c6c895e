SELECT puuid, gameName, tagLine, fetched_at, response_id
FROM {{account_answers}}
QUALIFY row_number() OVER (PARTITION BY puuid ORDER BY fetched_at DESC, response_id DESC) = 1
