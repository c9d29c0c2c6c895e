SELECT puuid,
       if(source.puuid IS NULL, target.gameName, source.gameName) AS gameName,
       if(source.puuid IS NULL, target.tagLine, source.tagLine) AS tagLine,
       shard
FROM stored_profiles AS target FULL JOIN {{profile_snapshot}} AS source USING (puuid)
