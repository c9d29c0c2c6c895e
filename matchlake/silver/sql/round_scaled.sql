SELECT puuid, matchId, fetched_at, round_even(kills / nullif(deaths, 0) * 100, 0) / 100 AS kd_ratio
FROM bronze_matches
