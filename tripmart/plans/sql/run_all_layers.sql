WITH sizes AS (
    SELECT (SELECT count(*) FROM (${facts})) AS facts, (SELECT count(*) FROM (${build_dim_locations})) AS dimension
)
SELECT 'bronze' AS layer, 'trips' AS table_name, count(*) AS row_count FROM raw_trips
UNION ALL SELECT 'bronze', 'zones', count(*) FROM zone_lookup
UNION ALL SELECT 'bronze', 'zone_geometry', count(*) FROM zone_shapes
UNION ALL SELECT 'silver', 'trips', facts FROM sizes
UNION ALL SELECT 'silver', 'zones', count(*) FROM (${clean_zones})
UNION ALL SELECT 'silver', 'zone_geometry', count(*) FROM (${clean_zone_geometry})
UNION ALL SELECT unnest(['gold', 'warehouse']), 'fact_trips', facts FROM sizes
UNION ALL SELECT unnest(['gold', 'warehouse']), 'dim_locations', dimension FROM sizes
UNION ALL
SELECT 'report', table_name, count(report)
FROM unnest([
    'payment_count_per_type', 'pickup_zone_count', 'total_revenue_per_day', 'total_tips_per_2_hours',
    'total_trip_per_day_and_hour'
]) AS tables (table_name)
LEFT JOIN (${materialize_reports}) ON report = table_name
GROUP BY table_name
