SELECT * FROM (${build_dim_locations})
QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY shape_area DESC, borough, zone, longitude, latitude) = 1
