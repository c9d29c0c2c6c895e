SELECT puuid,
       row_number() OVER (
           PARTITION BY puuid ORDER BY gameCreation DESC, win, kills, deaths, assists, visionScore
       ) AS recency_rank,
       gameCreation, win, kills, deaths, assists, visionScore,
       recency_rank > 5 AS in_baseline
FROM {{silver_matches}}
