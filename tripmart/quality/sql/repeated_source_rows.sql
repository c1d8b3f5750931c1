SELECT trip_id, min(trip_id) OVER copies AS first_trip_id, row_number() OVER copies AS copy_no
FROM source_trips
WINDOW copies AS (PARTITION BY ${trip_columns} ORDER BY trip_id)
QUALIFY copy_no > 1
