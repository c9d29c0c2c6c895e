SELECT 'registro' || nick || tag AS folder,
       count(DISTINCT (nick, tag)) AS handles, count(*) AS requests, count(DISTINCT puuid) AS accounts
FROM {{split_handles}} JOIN {{account_lookup}} USING (request_id)
WHERE is_valid
GROUP BY folder
HAVING handles > 1
