SELECT trip_key, pickup_location_id, borough, zone
FROM (${facts}) JOIN (${build_dim_locations}) ON pickup_location_id = location_id
