WITH steps AS (
    SELECT crs, locationid, unnest(ring[:-2]) AS p, unnest(ring[2:]) AS q
    FROM (SELECT crs, locationid, unnest(rings) AS ring FROM zone_shapes)
),
segments AS (SELECT DISTINCT crs, locationid, least(p, q) AS low, greatest(p, q) AS high FROM steps WHERE p <> q),
neighbours AS (
    SELECT a.locationid AS location_a, b.locationid AS location_b, count(*) AS shared_segments
    FROM segments AS a JOIN segments AS b USING (crs, low, high)
    WHERE a.locationid < b.locationid
    GROUP BY ALL
),
flows AS (
    SELECT pickup_location_id AS source, dropoff_location_id AS target, count(*) AS trips FROM (${facts}) GROUP BY ALL
)
SELECT neighbours.*, coalesce(forth.trips, 0) AS trips_a_to_b, coalesce(back.trips, 0) AS trips_b_to_a
FROM neighbours
LEFT JOIN flows AS forth ON forth.source = location_a AND forth.target = location_b
LEFT JOIN flows AS back ON back.source = location_b AND back.target = location_a
