SELECT puuid FROM {{resolved_requests}} GROUP BY puuid ORDER BY count(*) DESC, puuid LIMIT 1
