SELECT
    (SELECT coalesce(max(trip_id), 0) FROM source_trips)
        + row_number() OVER (ORDER BY tpep_pickup_datetime, file_month, ${trip_columns}) AS trip_id,
    *
FROM raw_trips
