SELECT DISTINCT kind, 'https://americas.api.example' || path AS url
FROM (
    SELECT 'account' AS kind,
           '/account/v1/accounts/by-handle/' || url_encode(nick) || '/' || url_encode(tag) AS path
    FROM {{split_handles}} WHERE is_valid
    UNION ALL
    SELECT 'matchlist', '/match/v5/matches/by-puuid/' || url_encode(puuid) || '/ids'
    FROM stored_profiles WHERE puuid IS NOT NULL
    UNION ALL
    SELECT 'match', '/match/v5/matches/' || url_encode(matchId) FROM bronze_matches
)
