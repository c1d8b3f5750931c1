WITH trips AS (
    SELECT
        file_month AS month, count(*) AS delivered, count(DISTINCT raw_trips) AS different,
        (SELECT count(*) FROM (${facts}) AS fact WHERE fact.month = trips_of_month.file_month) AS kept
    FROM (SELECT file_month, raw_trips FROM raw_trips) AS trips_of_month
    GROUP BY file_month
),
zones AS (
    SELECT
        'zones' AS dataset, count(*) AS delivered, count(DISTINCT zone_lookup) AS different,
        (SELECT count(*) FROM (${clean_zones})) AS kept
    FROM zone_lookup
    UNION ALL
    SELECT 'zone_geometry', count(*), count(DISTINCT located), (SELECT count(*) FROM (${clean_zone_geometry}))
    FROM (${located_zones}) AS located
)
SELECT
    'trips' AS dataset, month, unnest(['input', 'deduplicated', 'null_checked', 'in_range', 'output']) AS stage,
    unnest([delivered, different, different, kept, kept]) AS row_count
FROM trips
UNION ALL
SELECT
    dataset, NULL, unnest(['input', 'deduplicated', 'null_checked', 'output']),
    unnest([delivered, different, kept, kept])
FROM zones
