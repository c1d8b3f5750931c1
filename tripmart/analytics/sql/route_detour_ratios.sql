WITH places AS (
    SELECT location_id, radians(longitude::DOUBLE) AS lon, radians(latitude::DOUBLE) AS lat FROM (${main_locations})
),
routes AS (
    SELECT pickup_location_id, dropoff_location_id, count(*) AS trips, median(trip_distance::DOUBLE) AS median_miles
    FROM (${facts})
    WHERE isfinite(trip_distance) AND trip_distance > 0 AND pickup_location_id <> dropoff_location_id
    GROUP BY ALL
)
SELECT
    routes.*,
    2 * 3958.8 * asin(sqrt(
        pow(sin((b.lat - a.lat) / 2), 2) + cos(a.lat) * cos(b.lat) * pow(sin((b.lon - a.lon) / 2), 2)
    )) AS straight_miles,
    median_miles / nullif(straight_miles, 0) AS detour_ratio
FROM routes
JOIN places AS a ON a.location_id = pickup_location_id
JOIN places AS b ON b.location_id = dropoff_location_id
