WITH delivered AS (SELECT DISTINCT * FROM raw_trips),
charges AS (
    SELECT
        month, total_amount,
        row(vendorid, pickup_datetime, dropoff_datetime, pulocationid, dolocationid, total_amount) AS trip,
        row_number() OVER (PARTITION BY trip) AS charge_no
    FROM (${valid_trips})
),
reversals AS (
    SELECT
        row(vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid, (-total_amount)::FLOAT)
            AS trip,
        count(*) AS refunds
    FROM (SELECT DISTINCT ${trip_columns} FROM raw_trips WHERE total_amount < 0)
    GROUP BY ALL
)
SELECT
    month, count(*) AS trips, sum(total_amount::DOUBLE) AS gross_revenue,
    count(*) FILTER (charge_no <= refunds) AS cancelled_trips,
    sum(if(charge_no <= refunds, 0, total_amount::DOUBLE)) AS net_revenue
FROM charges LEFT JOIN reversals ON charges.trip IS NOT DISTINCT FROM reversals.trip
GROUP BY month
