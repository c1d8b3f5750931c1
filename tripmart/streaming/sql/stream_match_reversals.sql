SELECT
    vendorid, tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
    pulocationid AS pickup_location_id, dolocationid AS dropoff_location_id, abs(total_amount)::FLOAT AS amount,
    count(*) FILTER (total_amount < 0) AS reversals, count(*) FILTER (total_amount > 0) AS charges
FROM (SELECT DISTINCT ${trip_columns} FROM raw_trips WHERE NOT isnan(total_amount))
GROUP BY ALL
HAVING reversals > 0
