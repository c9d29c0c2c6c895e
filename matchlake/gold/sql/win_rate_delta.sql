SELECT puuid, win_rate_delta FROM {{player_kpis}}
