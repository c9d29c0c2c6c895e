WITH ingested AS (SELECT * FROM {{bronze_ingest}}),
held AS (SELECT * FROM {{silver_matches}}),
added AS (
    -- The cleaning is applied to the ingested rows by letting them stand in for bronze.
    WITH bronze_matches AS (SELECT * FROM ingested)
    SELECT * EXCLUDE (mark)
    FROM {{silver_matches}}
    LEFT JOIN (SELECT puuid, max(gameCreation) AS mark FROM held GROUP BY puuid) USING (puuid)
    WHERE mark IS NULL OR gameCreation > mark
), games AS (
    SELECT * FROM held UNION ALL SELECT * FROM added
), favourites AS (
    SELECT puuid, championName AS top_champion
    FROM games
    WHERE championName IS NOT NULL
    GROUP BY puuid, championName
    QUALIFY row_number() OVER (PARTITION BY puuid ORDER BY count(*) DESC, championName) = 1
)
SELECT puuid, coalesce(bronze_added, 0) AS bronze_added, coalesce(silver_added, 0) AS silver_added,
       coalesce(kpis.games, 0) AS games,
       win_rate, win_rate_delta, kda, kda_delta, vision, vision_delta, top_champion
FROM {{profile_snapshot}}
LEFT JOIN (SELECT puuid, count(*) AS bronze_added FROM ingested GROUP BY puuid) USING (puuid)
LEFT JOIN (SELECT puuid, count(*) AS silver_added FROM added GROUP BY puuid) USING (puuid)
LEFT JOIN {{kpis_of_games}} AS kpis USING (puuid)
LEFT JOIN favourites USING (puuid)
