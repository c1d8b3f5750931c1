WITH places AS (${main_locations})
SELECT
    a.borough AS pickup_borough, b.borough AS dropoff_borough, hour(pickup_datetime)::INTEGER AS hour,
    count(*) AS trips, median(trip_distance::DOUBLE * 60 / trip_duration) AS median_mph
FROM (${facts})
LEFT JOIN places AS a ON a.location_id = pickup_location_id
LEFT JOIN places AS b ON b.location_id = dropoff_location_id
WHERE trip_duration > 0 AND isfinite(trip_distance) AND trip_distance > 0
GROUP BY ALL
