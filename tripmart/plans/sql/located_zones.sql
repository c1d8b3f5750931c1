-- Every feature's attributes and centroid, which is null where there is none.
WITH shifted AS (
    SELECT
        objectid, ring_no, point_no,
        min(longitude) OVER feature AS origin_x, min(latitude) OVER feature AS origin_y,
        longitude - origin_x AS x, latitude - origin_y AS y
    FROM (${reproject_zone_polygons})
    WINDOW feature AS (PARTITION BY objectid)
),
edges AS (
    SELECT *, lead(x) OVER ring AS next_x, lead(y) OVER ring AS next_y, x * next_y - next_x * y AS area
    FROM shifted
    WINDOW ring AS (PARTITION BY objectid, ring_no ORDER BY point_no)
),
centroids AS (
    SELECT
        objectid,
        origin_x + sum((x + next_x) * area ORDER BY area, x, y) / (3 * sum(area ORDER BY area)) AS longitude,
        origin_y + sum((y + next_y) * area ORDER BY area, x, y) / (3 * sum(area ORDER BY area)) AS latitude
    FROM edges
    GROUP BY objectid, origin_x, origin_y
    HAVING abs(sum(area)) > 1e-15
)
SELECT locationid, borough, zone, shape_leng, shape_area, longitude, latitude
FROM zone_shapes LEFT JOIN centroids USING (objectid)
