WITH gaps AS (
    SELECT
        pickup_location_id, pickup_datetime, total_amount,
        epoch_us(pickup_datetime) - epoch_us(lag(pickup_datetime) OVER in_order) > 1800000000 AS follows_pause
    FROM (${facts})
    WHERE pickup_location_id IS NOT NULL
    WINDOW in_order AS (PARTITION BY pickup_location_id ORDER BY pickup_datetime)
),
numbered AS (
    SELECT
        *, count(*) FILTER (follows_pause) OVER (PARTITION BY pickup_location_id ORDER BY pickup_datetime) AS spell_no
    FROM gaps
)
SELECT
    pickup_location_id, min(pickup_datetime) AS first_pickup, max(pickup_datetime) AS last_pickup, count(*) AS trips,
    sum(total_amount::DOUBLE) AS revenue
FROM numbered
GROUP BY pickup_location_id, spell_no
