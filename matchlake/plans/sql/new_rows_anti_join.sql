SELECT matchId, seat, puuid, championName, gameCreation
FROM {{explode_participants}} AS source
ANTI JOIN bronze_matches AS target
    ON source.puuid = target.puuid AND source.championName = target.championName
    AND abs(source.gameCreation::HUGEINT - target.gameCreation) <= 60000
