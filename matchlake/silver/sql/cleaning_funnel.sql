WITH kept AS (
    SELECT fetch_date, count(*) AS games
    FROM (SELECT * EXCLUDE (fetched_at), min(fetched_at)::DATE AS fetch_date FROM {{clean_fetches}} GROUP BY ALL)
    GROUP BY fetch_date
)
SELECT fetched_at::DATE AS fetch_date,
       count(*) AS bronze_rows,
       count(*) FILTER (verdict = 'junk_lane') AS junk_lane,
       count(*) FILTER (verdict = 'unranked') AS unranked,
       count(*) FILTER (verdict = 'bad_counter') AS bad_counter,
       count(*) FILTER (verdict = 'clean') - coalesce(max(games), 0) AS repeated,
       coalesce(max(games), 0) AS kept
FROM {{judged_rows}} LEFT JOIN kept ON kept.fetch_date = fetched_at::DATE
GROUP BY fetched_at::DATE
