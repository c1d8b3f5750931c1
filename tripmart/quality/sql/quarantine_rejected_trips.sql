SELECT
    *,
    concat_ws(
        ',',
        if(vendorid BETWEEN 1 AND 2, NULL, 'vendorid'),
        if(date_trunc('month', tpep_pickup_datetime) = file_month, NULL, 'tpep_pickup_datetime'),
        if(date_trunc('month', tpep_dropoff_datetime) = file_month, NULL, 'tpep_dropoff_datetime'),
        if(passenger_count >= 0, NULL, 'passenger_count'),
        if(trip_distance::FLOAT >= 0, NULL, 'trip_distance'),
        if(ratecodeid BETWEEN 1 AND 6, NULL, 'ratecodeid'),
        if(fare_amount::FLOAT >= 0, NULL, 'fare_amount'),
        if(extra::FLOAT >= 0, NULL, 'extra'),
        if(mta_tax::FLOAT >= 0, NULL, 'mta_tax'),
        if(tip_amount::FLOAT >= 0, NULL, 'tip_amount'),
        if(tolls_amount::FLOAT >= 0, NULL, 'tolls_amount'),
        if(improvement_surcharge::FLOAT >= 0, NULL, 'improvement_surcharge'),
        if(total_amount::FLOAT >= 0, NULL, 'total_amount'),
        if(congestion_surcharge::FLOAT >= 0, NULL, 'congestion_surcharge'),
        if(airport_fee::FLOAT >= 0, NULL, 'airport_fee')
    ) AS reasons
FROM (SELECT *, count(*) AS copies FROM raw_trips GROUP BY ALL)
WHERE reasons <> ''
