SELECT * FROM {{silver_matches}} SEMI JOIN {{most_requested_account}} USING (puuid)
