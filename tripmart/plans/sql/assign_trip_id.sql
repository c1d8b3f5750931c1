SELECT
    row_number() OVER (ORDER BY tpep_pickup_datetime, source_trips.trip_id) AS trip_id,
    source_trips.trip_id AS former_trip_id, ${trip_columns}
FROM source_trips
