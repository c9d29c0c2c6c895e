SELECT puuid, max(gameCreation) AS high_water FROM {{silver_matches}} GROUP BY puuid
