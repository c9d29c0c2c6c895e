SELECT puuid, games AS "Partidas Jugadas", championName AS "Campeón", win_rate AS "Winrate (%)",
       kd_ratio AS "KDA"
FROM {{pool_by_games}}
