SELECT * EXCLUDE (in_baseline) FROM {{sort_by_recency}} WHERE in_baseline
