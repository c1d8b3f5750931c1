WITH used AS (SELECT * FROM (${facts}) WHERE pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL),
judged AS (
    SELECT
        month, pickup_location_id,
        EXISTS (
            SELECT 1 FROM used AS partner
            WHERE partner.pickup_location_id = own.pickup_location_id
                AND partner.dropoff_location_id = own.dropoff_location_id
                AND partner.trip_key <> own.trip_key
                AND abs(epoch_us(partner.pickup_datetime) - epoch_us(own.pickup_datetime)) <= 300000000
                AND partner.passenger_count::BIGINT + own.passenger_count <= 4
        ) AS has_partner
    FROM used AS own
)
SELECT
    month, pickup_location_id, count(*) AS trips, count(*) FILTER (has_partner) AS shareable_trips,
    shareable_trips / trips AS share
FROM judged
GROUP BY month, pickup_location_id
