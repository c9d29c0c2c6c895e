SELECT puuid, bar_position, championName, games, win_rate FROM {{pool_shares}}
