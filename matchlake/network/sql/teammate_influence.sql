WITH RECURSIVE links AS MATERIALIZED (
    SELECT *, games / sum(games) OVER (PARTITION BY puuid) AS portion FROM {{teammate_links}}
), scores AS (
    SELECT DISTINCT puuid, 0 AS step, 1::DOUBLE AS influence FROM links
    UNION ALL
    SELECT partner, step + 1, 0.15 + 0.85 * sum(influence * portion)
    FROM scores JOIN links USING (puuid)
    WHERE step < 10
    GROUP BY partner, step
)
SELECT puuid, influence FROM scores WHERE step = 10
