SELECT zone, count(*) AS count
FROM (${facts}) JOIN (${build_dim_locations}) ON pickup_location_id = location_id
GROUP BY ALL
