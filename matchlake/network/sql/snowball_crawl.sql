WITH RECURSIVE lists AS MATERIALIZED (SELECT * FROM {{usable_lists}}),
leads AS MATERIALIZED (
    SELECT DISTINCT listed.puuid, seats.puuid AS met
    FROM (SELECT puuid, unnest(ids) AS matchId FROM lists) AS listed
    JOIN {{explode_participants}} AS seats USING (matchId)
    WHERE seats.puuid != 'BOT'
), reached (puuid, hops) USING KEY (puuid) AS (
    SELECT puuid, 0 FROM {{most_requested_account}} WHERE puuid != 'BOT'
    UNION ALL
    SELECT DISTINCT met, hops + 1
    FROM reached JOIN leads USING (puuid)
    WHERE met NOT IN (SELECT puuid FROM recurring.reached)
)
SELECT puuid, hops, puuid IN (SELECT puuid FROM lists) AS has_list FROM reached
