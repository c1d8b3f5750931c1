SELECT
    ${time_range} AS time_range, payment_type, count(*) AS trips, count(*) FILTER (tip_amount > 0) AS tipped_trips,
    sum(tip_amount::DOUBLE) AS tips, tips / nullif(sum(fare_amount::DOUBLE), 0) AS tip_rate
FROM (${facts})
GROUP BY time_range, payment_type
