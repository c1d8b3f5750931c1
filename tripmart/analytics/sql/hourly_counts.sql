SELECT month, pickup_location_id, date_trunc('hour', pickup_datetime) AS hour_start, count(*) AS trips
FROM (${facts})
GROUP BY ALL
