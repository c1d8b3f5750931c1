WITH ends AS (
    SELECT unnest(['pickup', 'dropoff']) AS role, unnest([pickup_location_id, dropoff_location_id]) AS location_id
    FROM (${facts})
),
known AS (SELECT location_id, count(*) AS matches FROM (${build_dim_locations}) GROUP BY ALL)
SELECT
    role, location_id, count(*) AS trips, coalesce(matches, 0) AS dimension_rows,
    CASE
        WHEN location_id IS NULL THEN 'null' WHEN matches = 1 THEN 'single' WHEN matches > 1 THEN 'repeated'
        ELSE 'missing'
    END AS status
FROM ends LEFT JOIN known USING (location_id)
GROUP BY role, location_id, matches
