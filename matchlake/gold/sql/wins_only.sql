SELECT * FROM {{silver_matches}} WHERE win
