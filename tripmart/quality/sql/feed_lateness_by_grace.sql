WITH delivered AS (SELECT * EXCLUDE (message_id, received_at), min(received_at) AS received_at FROM trip_feed GROUP BY ALL),
judged AS (
    SELECT vendor, pickup_datetime, received_at, unnest([0, 900, 1800, 3600, 21600, 86400, 604800]) AS grace_seconds
    FROM (${valid_trips})
)
SELECT
    vendor, grace_seconds,
    count(*) FILTER (received_at >= date_trunc('hour', pickup_datetime) + to_seconds(3600 + grace_seconds)) AS late_trips,
    count(*) AS trips, late_trips / trips AS late_share
FROM judged
GROUP BY vendor, grace_seconds
