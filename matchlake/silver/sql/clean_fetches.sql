SELECT puuid,
       epoch_ms(gameCreation) AT TIME ZONE 'UTC' AT TIME ZONE 'America/Argentina/Buenos_Aires'
           AS fecha_local,
       championName, lane,
       round_even((kills + assists) / if(deaths = 0, 1, deaths) * 100, 0) / 100 AS kda,
       coalesce(win, false) AS win,
       COLUMNS('^(kills|deaths|assists|total.*|goldEarned|visionScore|item\d)$')::INT,
       gameCreation, fetched_at
FROM {{judged_rows}}
WHERE verdict = 'clean'
