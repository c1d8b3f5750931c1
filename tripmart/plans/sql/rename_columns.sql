SELECT * RENAME (
    file_month AS month, tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
    pulocationid AS pickup_location_id, dolocationid AS dropoff_location_id
)
FROM raw_trips
