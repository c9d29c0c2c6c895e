SELECT puuid, championName, games, wins / games * 100 AS win_rate, damage / games AS mean_damage,
       coalesce(sum(games) OVER field, 0)::BIGINT AS field_games,
       sum(wins) OVER field / sum(games) OVER field * 100 AS field_win_rate,
       sum(damage) OVER field / sum(games) OVER field AS field_mean_damage
FROM (
    SELECT puuid, championName, count(*) AS games, count(*) FILTER (win) AS wins,
           sum(totalDamageDealtToChampions) AS damage
    FROM {{silver_matches}}
    WHERE championName IS NOT NULL
    GROUP BY ALL
)
WINDOW field AS (
    PARTITION BY championName ORDER BY puuid
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
)
