WITH calls AS (SELECT fetched_at, status FROM {{all_calls}})
SELECT min(refused.fetched_at) AS started_at, max(refused.fetched_at) AS last_refused_at,
       count(*) AS refused_calls, answered.fetched_at AS recovered_at
FROM (SELECT * FROM calls WHERE status = 403) AS refused
ASOF LEFT JOIN (SELECT * FROM calls WHERE status = 200) AS answered
    ON refused.fetched_at < answered.fetched_at
GROUP BY answered.fetched_at
