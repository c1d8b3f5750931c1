WITH trips AS (${facts}),
waits AS (
    SELECT
        arrival.dropoff_location_id AS location_id, hour(arrival.dropoff_datetime)::INTEGER AS hour,
        (epoch_us(departure.pickup_datetime) - epoch_us(arrival.dropoff_datetime)) / 1e6 AS wait
    FROM trips AS arrival ASOF LEFT JOIN trips AS departure
        ON arrival.dropoff_location_id = departure.pickup_location_id
        AND arrival.dropoff_datetime < departure.pickup_datetime
    WHERE arrival.dropoff_location_id IS NOT NULL
)
SELECT
    location_id, hour, count(*) AS dropoffs, count(wait) AS answered, avg(wait) AS mean_wait_seconds,
    max(wait) AS max_wait_seconds
FROM waits
GROUP BY ALL
