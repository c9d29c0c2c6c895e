SELECT puuid,
       row_number() OVER (ORDER BY win_rate DESC, games DESC, puuid) AS ladder_rank,
       100 * (rank() OVER (ORDER BY win_rate) - 1) / rivals AS win_rate_percentile,
       100 * (rank() OVER (ORDER BY kda) - 1) / rivals AS kda_percentile,
       100 * (rank() OVER (ORDER BY vision) - 1) / rivals AS vision_percentile
FROM (SELECT *, greatest(count(*) OVER () - 1, 1) AS rivals FROM {{player_kpis}} WHERE games >= 10)
