SELECT * FROM {{champion_ratios}} ORDER BY puuid, games DESC, championName
