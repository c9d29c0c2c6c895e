SELECT local_weekday::INT AS local_weekday, local_hour::INT AS local_hour,
       count(puuid) AS games, count(DISTINCT puuid) AS players,
       count(*) FILTER (win) / nullif(count(puuid), 0) * 100 AS win_rate
FROM (SELECT range // 24 + 1 AS local_weekday, range % 24 AS local_hour FROM range(168)) AS slots
LEFT JOIN {{silver_matches}} ON isodow(fecha_local) = local_weekday AND hour(fecha_local) = local_hour
GROUP BY slots.local_weekday, slots.local_hour
