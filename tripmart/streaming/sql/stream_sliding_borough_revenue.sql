WITH placed AS (
    SELECT date_trunc('hour', pickup_datetime) - to_hours(unnest([0, 1])) AS window_start, borough, total_amount
    FROM (${facts}) LEFT JOIN (${main_locations}) ON location_id = pickup_location_id
)
SELECT
    window_start, borough, window_start + INTERVAL 2 HOURS AS window_end, count(*) AS trips,
    sum(total_amount::DOUBLE) AS revenue
FROM placed
GROUP BY window_start, borough
