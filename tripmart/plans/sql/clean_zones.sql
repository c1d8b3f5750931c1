SELECT locationid AS location_id, borough, zone
FROM (SELECT DISTINCT * FROM zone_lookup WHERE COLUMNS(*) IS NOT NULL)
