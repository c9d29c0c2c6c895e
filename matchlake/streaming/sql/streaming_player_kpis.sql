SELECT * FROM {{player_kpis}}
