SELECT puuid, win_rate FROM {{player_kpis}}
