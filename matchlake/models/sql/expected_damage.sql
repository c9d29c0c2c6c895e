SELECT championName, count(*) AS games,
       regr_slope(totalDamageDealtToChampions, goldEarned) AS slope,
       regr_intercept(totalDamageDealtToChampions, goldEarned) AS intercept,
       CASE WHEN count(DISTINCT totalDamageDealtToChampions) > 1
            THEN corr(totalDamageDealtToChampions, goldEarned) ** 2 END AS r_squared
FROM {{silver_matches}}
WHERE championName IS NOT NULL
GROUP BY championName
HAVING games >= 10 AND count(DISTINCT goldEarned) > 1
