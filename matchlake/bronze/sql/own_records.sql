SELECT * FROM {{fetched_participants}} SEMI JOIN {{player_match_join}} USING (puuid, response_id)
