SELECT puuid, vision_delta FROM {{player_kpis}}
