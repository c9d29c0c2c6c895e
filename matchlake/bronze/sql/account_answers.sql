SELECT * FROM (
    SELECT response_id, nick, tag, fetched_at,
           try_cast(body AS JSON) ->> '$.puuid' AS puuid,
           try_cast(body AS JSON) ->> '$.gameName' AS gameName,
           try_cast(body AS JSON) ->> '$.tagLine' AS tagLine
    FROM account_responses
    WHERE status = 200
)
WHERE puuid IS NOT NULL
