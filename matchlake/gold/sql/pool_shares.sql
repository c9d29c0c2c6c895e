SELECT puuid, championName, games, win_rate, kd_ratio,
       games / sum(games) OVER (PARTITION BY puuid) AS share,
       row_number() OVER (PARTITION BY puuid ORDER BY games, championName)::INT AS bar_position
FROM {{champion_ratios}}
