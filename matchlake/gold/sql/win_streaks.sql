WITH placed AS (
    SELECT puuid, win, row_number() OVER (PARTITION BY puuid ORDER BY gameCreation DESC, win) AS place
    FROM {{silver_matches}}
), streaks AS (
    SELECT puuid, win, count(*) AS games, min(place) AS first_place
    FROM (SELECT *, place - row_number() OVER (PARTITION BY puuid, win ORDER BY place) AS island FROM placed)
    GROUP BY puuid, win, island
)
SELECT puuid, count(*) AS streaks,
       max(if(win, games, 0)) AS longest_wins, max(if(win, 0, games)) AS longest_losses,
       arg_min(if(win, games, -games), first_place) AS current_streak
FROM streaks
GROUP BY puuid
