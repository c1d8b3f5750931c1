WITH counts AS (${hourly_counts}),
hours AS (
    SELECT unnest(range(month::TIMESTAMP, month + INTERVAL 1 MONTH, INTERVAL 1 HOUR)) AS hour_start
    FROM (SELECT DISTINCT month FROM counts)
),
zone_hours AS (
    SELECT pickup_location_id, unnest((SELECT list(hour_start) FROM hours)) AS hour_start
    FROM (SELECT DISTINCT pickup_location_id FROM counts WHERE pickup_location_id IS NOT NULL)
),
series AS (
    SELECT pickup_location_id, hour_start, coalesce(trips, 0) AS trips
    FROM zone_hours LEFT JOIN counts USING (pickup_location_id, hour_start)
)
SELECT
    *,
    max(trips) OVER (clock RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND INTERVAL 24 HOURS PRECEDING)
        AS trips_day_before,
    max(trips) OVER (clock RANGE BETWEEN INTERVAL 168 HOURS PRECEDING AND INTERVAL 168 HOURS PRECEDING)
        AS trips_week_before,
    (sum(trips) OVER (clock RANGE INTERVAL 24 HOURS PRECEDING) - trips)::BIGINT AS trips_last_24_hours
FROM series
WINDOW clock AS (PARTITION BY pickup_location_id ORDER BY hour_start)
