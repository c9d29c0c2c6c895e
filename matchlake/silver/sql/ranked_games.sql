SELECT * FROM {{silver_matches}}
