SELECT puuid, kda_delta FROM {{player_kpis}}
