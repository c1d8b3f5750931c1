SELECT trip_key, pickup_datetime, pickup_location_id, total_amount FROM (${facts})
UNION ALL
SELECT trip_key, pickup_datetime, pickup_location_id, total_amount FROM (${reissued_facts})
