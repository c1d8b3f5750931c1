trip_key, vendor, pickup_datetime, dropoff_datetime, passenger_count, trip_distance, trip_duration,
pickup_location_id, dropoff_location_id, ratecode, payment_type, fare_amount, extra, mta_tax,
improvement_surcharge, tip_amount, tolls_amount, total_amount, congestion_surcharge, airport_fee
