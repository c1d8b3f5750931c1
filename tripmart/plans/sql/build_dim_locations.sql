SELECT geometry.* FROM (${clean_zones}) JOIN (${clean_zone_geometry}) AS geometry USING (location_id, borough, zone)
