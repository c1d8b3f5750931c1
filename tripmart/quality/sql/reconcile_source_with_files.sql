WITH delivered AS (SELECT * FROM raw_trips WHERE file_month = DATE '2024-04-01'),
in_file AS (SELECT ${trip_columns} FROM (${narrowed_trips})),
in_source AS (SELECT ${trip_columns} FROM source_trips),
sides AS (
    SELECT 'file' AS side, tpep_pickup_datetime FROM in_file
    UNION ALL SELECT 'source', tpep_pickup_datetime FROM in_source
    UNION ALL SELECT 'both', tpep_pickup_datetime FROM (FROM in_file INTERSECT ALL FROM in_source)
)
SELECT
    tpep_pickup_datetime::DATE AS pickup_date, count(*) FILTER (side = 'file') AS file_rows,
    count(*) FILTER (side = 'source') AS source_rows, count(*) FILTER (side = 'both') AS matched_rows,
    file_rows - matched_rows AS only_in_file, source_rows - matched_rows AS only_in_source
FROM sides
GROUP BY pickup_date
