WITH events AS (
    SELECT
        unnest([pickup_location_id, dropoff_location_id]) AS location_id,
        hour(unnest([pickup_datetime, dropoff_datetime]))::INTEGER AS hour, unnest([true, false]) AS is_pickup
    FROM (${facts})
),
zone_hours AS (
    SELECT location_id, unnest(range(24))::INTEGER AS hour
    FROM (SELECT DISTINCT location_id FROM events WHERE location_id IS NOT NULL)
),
counts AS (
    SELECT location_id, hour, count(*) FILTER (is_pickup) AS pickups, count(*) FILTER (NOT is_pickup) AS dropoffs
    FROM zone_hours LEFT JOIN events USING (location_id, hour)
    GROUP BY ALL
)
SELECT
    *, dropoffs - pickups AS net_flow,
    sum(dropoffs - pickups) OVER (PARTITION BY location_id ORDER BY hour)::BIGINT AS running_net
FROM counts
