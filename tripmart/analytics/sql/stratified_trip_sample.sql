WITH ranked AS (
    SELECT
        *, dense_rank() OVER (stratum ORDER BY trip_key) AS place, count(DISTINCT trip_key) OVER stratum AS key_count
    FROM (${facts})
    WINDOW stratum AS (PARTITION BY month, pickup_location_id)
)
SELECT
    month, pickup_location_id, trip_key, pickup_datetime, dropoff_location_id, trip_distance, total_amount,
    key_count / ceil(key_count / 100) AS weight
FROM ranked
WHERE place <= ceil(key_count / 100)
