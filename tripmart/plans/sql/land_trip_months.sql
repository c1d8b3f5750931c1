SELECT file_month AS month, ${trip_columns} FROM raw_trips
