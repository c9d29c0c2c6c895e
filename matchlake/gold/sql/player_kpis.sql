WITH games AS (SELECT * FROM {{silver_matches}})
SELECT * FROM {{kpis_of_games}}
