SELECT * EXCLUDE (present),
       (present - list_count(list_value(*COLUMNS(* EXCLUDE (puuid, matchId, fetched_at, present)))))::INT
           AS overflows
FROM (
    SELECT puuid, matchId, fetched_at,
           try_cast(COLUMNS('^(kills|deaths|assists)$') AS TINYINT),
           try_cast(COLUMNS('^(totalDamageDealtToChampions|goldEarned)$') AS INT),
           try_cast(visionScore AS TINYINT) AS visionScore,
           try_cast(COLUMNS('^(totalMinionsKilled|item\d)$') AS SMALLINT),
           list_count(list_value(*COLUMNS('^(kills|deaths|assists|total.*|goldEarned|visionScore|item\d)$')))
               AS present
    FROM bronze_matches
)
