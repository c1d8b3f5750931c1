SELECT * FROM (${read_zone_csv_files}) WHERE COLUMNS(*) IS NOT NULL
