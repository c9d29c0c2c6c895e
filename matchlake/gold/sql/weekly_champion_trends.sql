WITH weekly AS (
    SELECT date_trunc('week', fecha_local)::DATE AS week_start, championName, count(*) AS games,
           count(DISTINCT puuid) AS players, count(*) FILTER (win) / count(*) * 100 AS win_rate
    FROM {{silver_matches}}
    WHERE championName IS NOT NULL
    GROUP BY ALL
)
SELECT this.week_start, this.championName, this.games, this.players,
       this.games / sum(this.games) OVER (PARTITION BY this.week_start) AS pick_share,
       this.win_rate, previous.win_rate AS previous_win_rate
FROM weekly AS this
LEFT JOIN weekly AS previous
    ON previous.championName = this.championName AND previous.week_start = this.week_start - 7
