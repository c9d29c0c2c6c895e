SELECT puuid,
       count(DISTINCT listed.matchId) AS listed_matches,
       count(DISTINCT bronze_matches.matchId) AS stored_matches,
       CASE WHEN puuid NOT IN (SELECT puuid FROM bronze_matches) THEN 'first_load'
            WHEN listed_matches = stored_matches THEN 'current'
            WHEN listed_matches >= 20 AND stored_matches = 0 THEN 'gap'
            ELSE 'behind' END AS history_state
FROM {{match_id_list}} AS listed LEFT JOIN bronze_matches USING (puuid, matchId)
GROUP BY puuid
