SELECT * FROM {{merge_upsert}}
