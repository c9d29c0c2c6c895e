SELECT DISTINCT * FROM {{select_columns}}
