SELECT * FROM stored_profiles UNION ALL BY NAME SELECT * FROM {{profile_snapshot}}
