SELECT * EXCLUDE (load_number) FROM {{silver_loads}}
