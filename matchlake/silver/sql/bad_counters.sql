SELECT puuid, matchId, fetched_at,
       concat_ws(',', *COLUMNS(* EXCLUDE (puuid, matchId, fetched_at))) AS bad_counters
FROM (
    SELECT puuid, matchId, fetched_at,
           CASE WHEN try_cast(COLUMNS('^(kills|deaths|assists|total|gold|vision|item)') AS INT) IS NULL
                THEN alias(COLUMNS('^(kills|deaths|assists|total|gold|vision|item)')) END
    FROM {{judged_rows}}
    WHERE verdict = 'bad_counter'
)
