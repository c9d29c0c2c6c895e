SELECT strftime(fecha_local, '%Y-%m') AS game_month, lane,
       count(*) AS games, count(DISTINCT puuid) AS players, sum(kills)::BIGINT AS total_kills
FROM {{silver_matches}}
GROUP BY ALL
