-- The rows of `delivered`, with distance and amounts as floats.
SELECT * REPLACE (
    trip_distance::FLOAT AS trip_distance, fare_amount::FLOAT AS fare_amount, extra::FLOAT AS extra,
    mta_tax::FLOAT AS mta_tax, tip_amount::FLOAT AS tip_amount, tolls_amount::FLOAT AS tolls_amount,
    improvement_surcharge::FLOAT AS improvement_surcharge, total_amount::FLOAT AS total_amount,
    congestion_surcharge::FLOAT AS congestion_surcharge, airport_fee::FLOAT AS airport_fee
)
FROM delivered
