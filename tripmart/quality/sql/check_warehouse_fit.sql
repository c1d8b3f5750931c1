WITH checks AS (
    SELECT
        month, trip_key,
        unnest([
            'null_pickup_location', 'null_dropoff_location', 'null_payment_type', 'passengers_over_255',
            'fractional_seconds'
        ]) AS rule,
        unnest([
            pickup_location_id IS NULL, dropoff_location_id IS NULL, payment_type IS NULL, passenger_count > 255,
            epoch_us(pickup_datetime) % 1000000 <> 0 OR epoch_us(dropoff_datetime) % 1000000 <> 0
        ]) AS is_broken
    FROM (${facts})
)
SELECT
    month, rule, count(*) FILTER (is_broken) AS bad_rows, count(*) AS checked_rows,
    min(trip_key) FILTER (is_broken) AS example_key
FROM checks
GROUP BY ALL
