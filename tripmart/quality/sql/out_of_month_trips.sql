WITH delivered AS (SELECT DISTINCT * FROM raw_trips),
strays AS (
    SELECT *, trip_key IN (SELECT trip_key FROM (${facts})) AS is_loaded
    FROM (${labelled_trips})
    WHERE codes_valid AND quantities_valid AND NOT times_valid
        AND pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL
)
SELECT
    file_month, date_trunc('month', pickup_datetime)::DATE AS pickup_month, count(*) AS stray_rows,
    count(DISTINCT trip_key) AS stray_keys, count(DISTINCT trip_key) FILTER (is_loaded) AS loaded_keys,
    count(DISTINCT trip_key) FILTER (NOT is_loaded) AS lost_keys
FROM strays
GROUP BY ALL
