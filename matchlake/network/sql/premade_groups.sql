WITH RECURSIVE links AS MATERIALIZED (SELECT * FROM {{teammate_links}} WHERE games >= 5),
reach AS (
    SELECT puuid, partner AS reached FROM links
    UNION
    SELECT reach.puuid, links.partner FROM reach JOIN links ON links.puuid = reach.reached
)
SELECT puuid, min(reached) AS group_id, count(*) AS group_size, partners
FROM reach JOIN (SELECT puuid, count(*) AS partners FROM links GROUP BY puuid) USING (puuid)
GROUP BY puuid, partners
