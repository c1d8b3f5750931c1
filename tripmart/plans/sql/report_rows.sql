-- The five reports over the facts in `reported`, in long form.
WITH trips AS (SELECT *, dayname(pickup_datetime + INTERVAL 7 HOURS) AS weekday_name FROM reported)
SELECT 'payment_count_per_type' AS report, payment_type AS label, NULL::INTEGER AS hour, count(*)::DOUBLE AS value
FROM trips GROUP BY payment_type
UNION ALL
SELECT 'pickup_zone_count', zone, NULL, count(*)
FROM trips JOIN (${build_dim_locations}) ON pickup_location_id = location_id GROUP BY zone
UNION ALL
SELECT 'total_revenue_per_day', weekday_name, NULL, round_even(sum(total_amount::DOUBLE), 2)
FROM trips GROUP BY weekday_name
UNION ALL
SELECT 'total_tips_per_2_hours', ${time_range}, NULL, count(*)
FROM trips WHERE tip_amount > 0 GROUP BY 2
UNION ALL
SELECT 'total_trip_per_day_and_hour', weekday_name, hour(pickup_datetime)::INTEGER, count(*)
FROM trips GROUP BY 2, 3
