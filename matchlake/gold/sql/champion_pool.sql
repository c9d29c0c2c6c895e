SELECT *, row_number() OVER (PARTITION BY puuid ORDER BY games DESC, championName)::INT AS pool_rank
FROM {{champion_ratios}}
