-- The rows of `delivered`, with every fact column and the outcome of the three groups of rules.
WITH labelled AS (
    SELECT
        * EXCLUDE (payment_type),
        file_month AS month,
        tpep_pickup_datetime AS pickup_datetime,
        tpep_dropoff_datetime AS dropoff_datetime,
        pulocationid AS pickup_location_id,
        dolocationid AS dropoff_location_id,
        payment_type AS payment_code,
        CASE vendorid WHEN 1 THEN 'Creative Mobile Technologies' WHEN 2 THEN 'VeriFone Inc.' END AS vendor,
        CASE ratecodeid
            WHEN 1 THEN 'Standard rate' WHEN 2 THEN 'JFK' WHEN 3 THEN 'Newark' WHEN 4 THEN 'Nassau or Westchester'
            WHEN 5 THEN 'Negotiated fare' WHEN 6 THEN 'Group ride'
        END AS ratecode,
        CASE
            WHEN payment_type = 1 THEN 'Credit card' WHEN payment_type = 2 THEN 'Cash'
            WHEN payment_type = 3 THEN 'No charge' WHEN payment_type = 4 THEN 'Dispute'
            WHEN payment_type = 6 THEN 'Voided trip' WHEN payment_type IS NOT NULL THEN 'Unknown'
        END AS payment_type,
        CASE
            WHEN isnan(total_amount) THEN 'NaN'
            WHEN isinf(total_amount) THEN replace(total_amount::VARCHAR, 'inf', 'Infinity')
            WHEN total_amount = 0 OR abs(total_amount) >= 0.001::FLOAT AND abs(total_amount) < 1e7
                THEN total_amount::VARCHAR
            ELSE regexp_replace(
                list_filter(
                    [printf('%.' || decimals || 'E', total_amount) FOR decimals IN range(1, 9)],
                    lambda spelling: TRY_CAST(spelling AS FLOAT) = total_amount
                )[1],
                'E\+?(-?)0?', 'E\1'
            )
        END AS total_text
    FROM (${narrowed_trips})
)
SELECT
    *,
    (floor(epoch(dropoff_datetime)) - floor(epoch(pickup_datetime))) / 60 AS trip_duration,
    sha256(concat_ws(
        '||', vendor, pickup_datetime, pickup_location_id, dropoff_datetime, dropoff_location_id, passenger_count,
        total_text
    )) AS trip_key,
    (vendorid BETWEEN 1 AND 2 AND ratecodeid BETWEEN 1 AND 6) IS TRUE AS codes_valid,
    (date_trunc('month', pickup_datetime) = month AND date_trunc('month', dropoff_datetime) = month) IS TRUE
        AS times_valid,
    (
        passenger_count >= 0 AND trip_distance >= 0 AND fare_amount >= 0 AND extra >= 0 AND mta_tax >= 0
        AND tip_amount >= 0 AND tolls_amount >= 0 AND improvement_surcharge >= 0 AND total_amount >= 0
        AND congestion_surcharge >= 0 AND airport_fee >= 0
    ) IS TRUE AS quantities_valid
FROM labelled
