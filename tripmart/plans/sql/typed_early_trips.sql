-- The rows of `loose`, with the types of today's files.
WITH checked AS (
    SELECT
        file_month, trip_distance, store_and_fwd_flag, fare_amount, extra, mta_tax, tip_amount,
        improvement_surcharge, total_amount, congestion_surcharge,
        TRY_CAST(trunc(COLUMNS('passenger_count|ratecodeid')) AS INTEGER) AS "\0",
        TRY_CAST(
            regexp_extract(COLUMNS('vendorid|..locationid|payment_type'), '^\s*([+-]?\d+)\s*$', 1) AS INTEGER
        ) AS "\0",
        TRY_CAST(trim(COLUMNS('tolls_amount|airport_fee')) AS FLOAT) AS "\0",
        TRY_CAST(regexp_extract(
            COLUMNS('tpep_.*'), '^\s*(\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?)\s*$', 1
        ) AS TIMESTAMP) AS "\0"
    FROM loose
)
SELECT file_month, ${trip_columns} FROM checked
