WITH games AS (SELECT * FROM {{silver_loads}})
SELECT *
FROM {{kpis_of_games}}
JOIN (SELECT puuid, max(load_number) AS refreshed_in FROM games GROUP BY puuid) USING (puuid)
