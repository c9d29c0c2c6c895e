WITH kpis AS (SELECT * FROM {{player_kpis}}),
pools AS (
    SELECT puuid, count(*) AS champions, max(championName) FILTER (pool_rank = 1) AS top_champion
    FROM {{champion_pool}}
    GROUP BY puuid
)
SELECT puuid, games IS NOT NULL AS has_data, coalesce(games, 0) AS games,
       win_rate, win_rate_delta, kda, kda_delta, vision, vision_delta,
       coalesce(champions, 0) AS champions, top_champion
FROM (SELECT puuid FROM stored_profiles WHERE puuid IS NOT NULL UNION SELECT puuid FROM kpis)
LEFT JOIN kpis USING (puuid)
LEFT JOIN pools USING (puuid)
