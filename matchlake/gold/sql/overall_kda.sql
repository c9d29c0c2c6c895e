SELECT puuid, kda FROM {{player_kpis}}
