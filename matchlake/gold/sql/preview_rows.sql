SELECT puuid,
       row_number() OVER (
           PARTITION BY puuid
           ORDER BY gameCreation DESC, win, kills, deaths, assists, visionScore,
                    championName NULLS FIRST, lane NULLS FIRST
       )::INT AS recency_rank,
       fecha_local, championName, lane, win, kda
FROM {{silver_matches}}
QUALIFY recency_rank <= 5
