SELECT
    'yellow_tripdata_' || strftime(file_month, '%Y-%m') AS source,
    * EXCLUDE (file_month) REPLACE (nullif(store_and_fwd_flag, '') AS store_and_fwd_flag)
FROM raw_trips
