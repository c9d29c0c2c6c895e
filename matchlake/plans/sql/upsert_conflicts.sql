WITH versions AS (
    SELECT * EXCLUDE (fetched_at),
           count(*) FILTER (fetched_at < '2024-04-01') AS in_target,
           count(*) FILTER (fetched_at >= '2024-04-01') AS in_source
    FROM bronze_matches
    GROUP BY ALL
)
SELECT puuid, matchId, sum(in_source)::BIGINT AS source_rows, sum(in_target)::BIGINT AS target_rows,
       count(*) FILTER (in_source > 0) AS source_versions
FROM versions
GROUP BY puuid, matchId
HAVING source_rows > 1 AND target_rows > 0
