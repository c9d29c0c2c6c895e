SELECT puuid, matchId, fetched_at,
       started_utc AT TIME ZONE 'UTC' AT TIME ZONE 'America/Argentina/Buenos_Aires' AS fecha_local
FROM {{epoch_to_timestamp}}
