-- One typed row per loaded CSV line.
WITH split AS (
    SELECT
        file_path, line_no,
        [
            nullif(CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
            FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
        ] AS texts,
        [TRY_CAST(regexp_extract(field, '^([+-]?\d+)(\.0+)?$', 1) AS INTEGER) FOR field IN texts] AS integers,
        [TRY_CAST(field AS FLOAT) FOR field IN texts] AS floats,
        [
            TRY_CAST(regexp_extract(field, '^\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?$') AS TIMESTAMP)
            FOR field IN texts
        ] AS times
    FROM trip_csv_lines
    WHERE contains(file_path, 'yellow') AND line_no > 1 AND line_text <> ''
)
SELECT
    file_path, line_no, TRY_CAST(integers[1] AS SMALLINT) AS vendorid, times[2] AS tpep_pickup_datetime,
    times[3] AS tpep_dropoff_datetime, integers[4] AS passenger_count, floats[5] AS trip_distance,
    integers[6] AS ratecodeid, left(texts[7], 1) AS store_and_fwd_flag, integers[8] AS pulocationid,
    integers[9] AS dolocationid, integers[10] AS payment_type, floats[11] AS fare_amount, floats[12] AS extra,
    floats[13] AS mta_tax, floats[14] AS tip_amount, floats[15] AS tolls_amount, floats[16] AS improvement_surcharge,
    floats[17] AS total_amount, floats[18] AS congestion_surcharge, floats[19] AS airport_fee
FROM split
