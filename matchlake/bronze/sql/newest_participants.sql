SELECT * FROM {{fetched_participants}} SEMI JOIN {{newest_matches}} USING (response_id)
