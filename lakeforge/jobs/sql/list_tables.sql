SELECT lower(table_name) AS table_name FROM load_config
