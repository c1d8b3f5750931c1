WITH areas AS (
    SELECT location_id, sum(shape_area::DOUBLE) / 27878400 AS square_miles
    FROM (SELECT DISTINCT * FROM (${build_dim_locations}))
    GROUP BY ALL
),
pickups AS (SELECT pickup_location_id AS location_id, count(*) AS counted FROM (${facts}) GROUP BY ALL)
SELECT
    location_id, zone, longitude, latitude, square_miles, coalesce(counted, 0) AS trips,
    trips / nullif(square_miles, 0) AS trips_per_square_mile
FROM (${main_locations}) JOIN areas USING (location_id) LEFT JOIN pickups USING (location_id)
