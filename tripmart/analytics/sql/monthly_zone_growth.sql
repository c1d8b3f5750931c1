WITH ranked AS (
    SELECT
        month, pickup_location_id, count(*) AS trips,
        rank() OVER (PARTITION BY month ORDER BY count(*) DESC)::INTEGER AS place
    FROM (${facts})
    WHERE pickup_location_id IS NOT NULL
    GROUP BY month, pickup_location_id
)
SELECT
    ranked.*, coalesce(earlier.trips, 0) AS previous_trips, earlier.place AS previous_place,
    ranked.trips / earlier.trips AS growth_ratio
FROM ranked LEFT JOIN ranked AS earlier
    ON earlier.pickup_location_id = ranked.pickup_location_id AND earlier.month = ranked.month - INTERVAL 1 MONTH
