WITH active AS (
    SELECT DISTINCT puuid, date_trunc('week', fecha_local)::DATE AS monday FROM {{silver_matches}}
), cohorts AS (
    SELECT puuid, min(monday) AS cohort_week, count(*) OVER (PARTITION BY min(monday)) AS cohort_players
    FROM active
    GROUP BY puuid
)
SELECT cohort_week, ((monday - cohort_week) // 7)::INT AS weeks_later, count(*) AS active_players,
       cohort_players, count(*) / cohort_players AS retention
FROM active JOIN cohorts USING (puuid)
GROUP BY cohort_week, monday, cohort_players
