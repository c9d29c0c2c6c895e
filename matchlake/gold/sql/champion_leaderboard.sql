SELECT championName,
       row_number() OVER (PARTITION BY championName ORDER BY win_rate DESC, games DESC, puuid)::INT
           AS place,
       puuid, games, win_rate, kd_ratio
FROM {{champion_ratios}}
WHERE games >= 5
QUALIFY place <= 10
