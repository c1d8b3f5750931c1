WITH delivered AS (
    SELECT min(trip_id) AS trip_id, * EXCLUDE (trip_id), date_trunc('month', tpep_pickup_datetime)::DATE AS file_month
    FROM source_trips
    GROUP BY ALL
)
SELECT trip_id, 1 AS loaded_in_run, ${fact_columns}, month FROM (${valid_trips})
