SELECT unnest([puuid_a, puuid_b]) AS puuid, unnest([puuid_b, puuid_a]) AS partner, games
FROM {{duo_win_rates}}
