SELECT endpoint, window_start, count(*) AS calls,
       count(*) FILTER (status = 200) AS ok, count(*) FILTER (status = 429) AS throttled,
       count(*) FILTER (status = 403) AS refused, count(*) FILTER (status IS NULL) AS unanswered
FROM (
    SELECT endpoint, status,
           time_bucket(INTERVAL 5 MINUTE, fetched_at) - to_minutes(unnest([0, 5])) AS window_start
    FROM {{all_calls}}
)
GROUP BY ALL
