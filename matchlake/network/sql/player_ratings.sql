WITH RECURSIVE seats AS MATERIALIZED (
    SELECT matchId, teamId, puuid, win
    FROM {{explode_participants}}
    WHERE queueId IN (420, 440) AND teamId IN (100, 200) AND puuid IS NOT NULL AND win IS NOT NULL
    QUALIFY count(DISTINCT teamId) OVER (PARTITION BY matchId) = 2
), ratings AS (
    SELECT puuid, count(*) AS games, 0 AS step, 1500::DOUBLE AS rating FROM seats GROUP BY puuid
    UNION ALL
    SELECT puuid, games, step + 1,
           rating + 400 * sum(win::INT - 1 / (1 + pow(10, (other_team - own_team) / 400))) / (games + 10)
    FROM (
        SELECT *, avg(rating) OVER (PARTITION BY matchId, teamId) AS own_team,
               avg(rating) OVER (
                   PARTITION BY matchId ORDER BY teamId
                   ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE GROUP
               ) AS other_team
        FROM ratings JOIN seats USING (puuid)
        WHERE step < 10
    )
    GROUP BY puuid, games, step, rating
)
SELECT puuid, games, rating FROM ratings WHERE step = 10
