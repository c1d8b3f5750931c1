WITH delivered AS (SELECT * FROM raw_trips)
SELECT file_month, pickup_datetime, trip_key FROM (${labelled_trips})
