WITH delivered AS (SELECT * FROM raw_trips)
SELECT pickup_datetime, dropoff_datetime, trip_duration FROM (${labelled_trips})
