SELECT trip_key, pickup_datetime, dayname(pickup_datetime + INTERVAL 7 HOURS) AS day FROM (${facts})
