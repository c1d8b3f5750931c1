WITH numbers AS (
    SELECT
        file_month AS month,
        COLUMNS(* EXCLUDE (file_month, tpep_pickup_datetime, tpep_dropoff_datetime, store_and_fwd_flag))::DOUBLE
    FROM raw_trips
),
cells AS (
    SELECT month, column_name, if(isnan(cell), NULL, cell) AS value
    FROM numbers UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (month))))
)
SELECT
    month, column_name, count(*) AS row_count, count(*) - count(value) AS missing_count,
    count(*) FILTER (value = 0) AS zero_count, count(*) FILTER (value < 0) AS negative_count,
    count(DISTINCT value) AS distinct_count, min(value) AS min_value, max(value) AS max_value
FROM cells
GROUP BY ALL
