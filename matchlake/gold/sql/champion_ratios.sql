SELECT puuid, games, championName,
       round_even(wins / games * 100 * 10, 0) / 10 AS win_rate,
       round_even(total_kills / nullif(total_deaths, 0) * 100, 0) / 100 AS kd_ratio
FROM {{champion_totals}}
