SELECT DISTINCT puuid, matchId, response_id
FROM {{profile_snapshot}} JOIN {{match_id_list}} USING (puuid) JOIN {{match_details}} USING (matchId)
