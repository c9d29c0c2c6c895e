WITH tries AS (
    SELECT log.matchId, count(usable.response_id) AS good, count(*) - good AS bad
    FROM match_responses AS log LEFT JOIN {{usable_matches}} AS usable USING (response_id)
    GROUP BY log.matchId
)
SELECT matchId, count(DISTINCT puuid) AS waiting_players,
       coalesce(good, 0) > 0 AS has_document, coalesce(bad, 0) AS failed_tries
FROM {{match_id_list}} ANTI JOIN bronze_matches USING (puuid, matchId) LEFT JOIN tries USING (matchId)
GROUP BY matchId, good, bad
