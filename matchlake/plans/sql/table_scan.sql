SELECT * FROM bronze_matches
