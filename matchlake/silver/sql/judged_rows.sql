SELECT *,
       CASE WHEN lane IN ('NONE', 'nan', 'null', 'NA', '') THEN 'junk_lane'
            WHEN queueId IS NULL OR queueId NOT IN (420, 440) THEN 'unranked'
            WHEN list_count(try_cast([
                kills, deaths, assists, totalDamageDealtToChampions, goldEarned, visionScore,
                totalMinionsKilled, item0, item1, item2, item3, item4, item5, item6
            ] AS INT[])) = 14 THEN 'clean'
            ELSE 'bad_counter' END AS verdict
FROM bronze_matches
