SELECT puuid, card, label,
       (round_even(figure * 100, 0)::BIGINT * 0.01)::VARCHAR || if(card = 1, '%', '') AS value_text,
       (round_even(delta * 100, 0)::BIGINT * 0.01)::VARCHAR || if(card = 1, '%', '') AS delta_text
FROM (
    SELECT puuid, unnest([1, 2, 3]) AS card,
           unnest(['Winrate Promedio', 'KDA Promedio', 'Vision Score Promedio']) AS label,
           unnest([win_rate, kda, vision]) AS figure,
           unnest([win_rate_delta, kda_delta, vision_delta]) AS delta
    FROM {{player_kpis}}
)
