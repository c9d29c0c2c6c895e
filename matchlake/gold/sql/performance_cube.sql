SELECT grouping(championName, lane, game_month)::INT AS rolled_up, championName, lane, game_month,
       count(DISTINCT puuid) AS players, count(*) AS games,
       count(*) FILTER (win) / count(*) * 100 AS win_rate,
       (sum(kills) + sum(assists)) / if(sum(deaths) = 0, 1, sum(deaths)) AS kda,
       sum(visionScore) / count(*) AS vision
FROM (SELECT *, strftime(fecha_local, '%Y-%m') AS game_month FROM {{silver_matches}})
GROUP BY CUBE (championName, lane, game_month)
HAVING games > 0
