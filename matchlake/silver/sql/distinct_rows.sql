SELECT puuid, gameCreation, * EXCLUDE (puuid, gameCreation, fecha_local, kda) FROM {{silver_matches}}
