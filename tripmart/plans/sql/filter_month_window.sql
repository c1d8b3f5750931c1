SELECT * FROM raw_trips WHERE date_trunc('month', COLUMNS('tpep_.*')) = file_month
