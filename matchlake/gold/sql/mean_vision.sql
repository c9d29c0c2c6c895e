SELECT puuid, vision FROM {{player_kpis}}
