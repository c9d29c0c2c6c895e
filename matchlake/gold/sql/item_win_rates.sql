SELECT championName, item_code, count(*) AS games, count(*) / max(all_games) AS carry_share,
       count(*) FILTER (win) / count(*) * 100 AS win_rate
FROM (
    SELECT championName, win, count(*) OVER (PARTITION BY championName) AS all_games,
           unnest(list_distinct([item0, item1, item2, item3, item4, item5, item6])) AS item_code
    FROM {{silver_matches}}
    WHERE championName IS NOT NULL
)
WHERE item_code != 0
GROUP BY ALL
