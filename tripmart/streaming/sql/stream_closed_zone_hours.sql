WITH delivered AS (SELECT DISTINCT * FROM raw_trips),
arrivals AS (
    SELECT
        pickup_location_id, date_trunc('hour', pickup_datetime) AS hour_start,
        hour_start + INTERVAL 90 MINUTES AS deadline, max(dropoff_datetime) OVER () AS clock,
        dropoff_datetime + if(store_and_fwd_flag = 'Y', INTERVAL 1 DAY, INTERVAL 0 DAY) AS sent_at
    FROM (${valid_trips})
)
SELECT
    pickup_location_id, hour_start, count(*) FILTER (sent_at < deadline) AS trips, count(*) - trips AS late_trips,
    bool_and(deadline <= clock) AS is_closed
FROM arrivals
GROUP BY pickup_location_id, hour_start
