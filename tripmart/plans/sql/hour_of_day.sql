SELECT trip_key, pickup_datetime, hour(pickup_datetime)::INTEGER AS hour FROM (${facts})
