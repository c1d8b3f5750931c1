WITH judged AS (
    SELECT
        *,
        total_amount::DOUBLE - (
            fare_amount::DOUBLE + extra + mta_tax + tip_amount + tolls_amount + improvement_surcharge
            + congestion_surcharge + airport_fee
        ) AS gap,
        CASE
            WHEN abs(gap) < 0.005 THEN 'balanced'
            WHEN abs(gap + congestion_surcharge) < 0.005 THEN 'congestion_left_out'
            ELSE 'other'
        END AS verdict
    FROM (${facts})
)
SELECT
    month, vendor, verdict, count(*) AS trips, sum(total_amount::DOUBLE) AS revenue,
    count(*) / sum(count(*)) OVER (PARTITION BY month, vendor) AS share
FROM judged
GROUP BY month, vendor, verdict
