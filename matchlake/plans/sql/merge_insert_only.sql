WITH target AS (SELECT * FROM bronze_matches WHERE fetched_at < '2024-04-01')
SELECT puuid, matchId, gameCreation, championName, visionScore, fetched_at
FROM (
    SELECT * FROM target
    UNION ALL
    SELECT * FROM bronze_matches ANTI JOIN target USING (puuid, matchId)
)
