WITH places AS (${main_locations})
SELECT
    month, trip_key, pickup_datetime, pickup_location_id, dropoff_location_id, total_amount,
    a.borough AS pickup_borough, a.zone AS pickup_zone,
    a.longitude AS pickup_longitude, a.latitude AS pickup_latitude,
    b.borough AS dropoff_borough, b.zone AS dropoff_zone,
    b.longitude AS dropoff_longitude, b.latitude AS dropoff_latitude
FROM (${facts})
LEFT JOIN places AS a ON a.location_id = pickup_location_id
LEFT JOIN places AS b ON b.location_id = dropoff_location_id
