SELECT
    dayname(pickup_datetime + INTERVAL 7 HOURS) AS day, hour(pickup_datetime)::INTEGER AS hour, count(*) AS trip_count
FROM (${facts})
GROUP BY ALL
