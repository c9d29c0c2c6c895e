SELECT puuid, championName, count(*) AS games, count(*) FILTER (win) AS wins,
       sum(kills)::BIGINT AS total_kills, sum(deaths)::BIGINT AS total_deaths
FROM {{silver_matches}}
WHERE championName IS NOT NULL
GROUP BY ALL
