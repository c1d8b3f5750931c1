WITH fares AS (SELECT * FROM (${facts}) WHERE isfinite(fare_amount)),
quartiles AS (
    SELECT
        pickup_location_id, dropoff_location_id, ratecode,
        list_sort(list(fare_amount))[(count(*) + 3) // 4] AS q1,
        list_sort(list(fare_amount))[(3 * count(*) + 3) // 4] AS q3
    FROM fares
    GROUP BY pickup_location_id, dropoff_location_id, ratecode
)
SELECT
    trip_key, pickup_location_id, dropoff_location_id, ratecode, fare_amount, q1, q3,
    CASE
        WHEN q1 - 1.5 * (q3::DOUBLE - q1) - fare_amount > 0.001 THEN 'low'
        WHEN fare_amount - (q3 + 1.5 * (q3::DOUBLE - q1)) > 0.001 THEN 'high'
    END AS side
FROM fares JOIN quartiles USING (pickup_location_id, dropoff_location_id, ratecode)
WHERE side IS NOT NULL
