SELECT
    locationid AS location_id, borough, zone, shape_leng::FLOAT AS shape_length, shape_area::FLOAT AS shape_area,
    longitude::FLOAT AS longitude, latitude::FLOAT AS latitude
FROM (SELECT DISTINCT * FROM (${located_zones}) WHERE COLUMNS(*) IS NOT NULL)
