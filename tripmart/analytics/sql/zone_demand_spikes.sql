WITH counts AS (${hourly_counts}),
echoes AS (
    SELECT pickup_location_id, hour_start + to_days(unnest([7, 14, 21, 28])) AS hour_start, trips AS earlier_trips
    FROM counts
),
candidates AS (
    SELECT
        month, pickup_location_id, hour_start, trips, coalesce(sum(earlier_trips), 0) / 4 AS baseline,
        trips / (baseline + 1) AS lift
    FROM counts LEFT JOIN echoes USING (pickup_location_id, hour_start)
    WHERE pickup_location_id IS NOT NULL AND hour_start >= (SELECT min(month) FROM counts) + INTERVAL 28 DAYS
    GROUP BY month, pickup_location_id, hour_start, trips
)
SELECT
    month, row_number() OVER (PARTITION BY month ORDER BY lift DESC, hour_start, pickup_location_id)::INTEGER AS place,
    * EXCLUDE (month)
FROM candidates
QUALIFY place <= 20
