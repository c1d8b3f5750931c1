SELECT * FROM raw_trips ORDER BY tpep_pickup_datetime NULLS FIRST
