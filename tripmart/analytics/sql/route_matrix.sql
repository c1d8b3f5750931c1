SELECT
    pickup_location_id, dropoff_location_id, count(*) AS trips, sum(passenger_count)::BIGINT AS passengers,
    sum(total_amount::DOUBLE) AS revenue,
    count(*) / sum(count(*)) OVER (PARTITION BY pickup_location_id) AS origin_share,
    quantile_cont(trip_duration, 0.5) FILTER (trip_duration > 0) AS median_minutes,
    quantile_cont(trip_duration, 0.9) FILTER (trip_duration > 0) AS p90_minutes
FROM (${facts})
GROUP BY pickup_location_id, dropoff_location_id
