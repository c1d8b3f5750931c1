SELECT
    month, pickup_location_id,
    row_number() OVER (PARTITION BY month, pickup_location_id ORDER BY count(*) DESC, dropoff_location_id)::INTEGER
        AS place,
    dropoff_location_id, count(*) AS trips,
    count(*) / sum(count(*)) OVER (PARTITION BY month, pickup_location_id) AS share
FROM (${facts})
WHERE pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL
GROUP BY month, pickup_location_id, dropoff_location_id
QUALIFY place <= 3
