SELECT championName,
       try_cast((chosen -> '$.styles[0].style')::VARCHAR AS BIGINT) AS primary_style,
       try_cast((chosen -> '$.styles[1].style')::VARCHAR AS BIGINT) AS secondary_style,
       count(*) AS games, count(*) FILTER (win) / count(*) * 100 AS win_rate
FROM (SELECT *, try_cast(replace(perks, '''', '"') AS JSON) AS chosen FROM {{bronze_compaction}})
WHERE queueId IN (420, 440) AND championName IS NOT NULL AND primary_style IS NOT NULL
GROUP BY ALL
