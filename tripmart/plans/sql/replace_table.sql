SELECT * EXCLUDE (release_id) FROM (${read_zone_csv_files})
