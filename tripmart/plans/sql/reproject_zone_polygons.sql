-- The conic is inverted by fixed-point iteration on the latitude.
WITH ellipsoid AS (
    SELECT
        sqrt(2 / 298.257222101 - pow(298.257222101, -2)) AS e,
        [radians(40 + 40 / 60), radians(41 + 2 / 60), radians(40 + 10 / 60)] AS latitudes
),
parallels AS (
    SELECT
        e,
        [cos(p) / sqrt(1 - pow(e * sin(p), 2)) FOR p IN latitudes] AS m,
        [tan(pi() / 4 - p / 2) / pow((1 - e * sin(p)) / (1 + e * sin(p)), e / 2) FOR p IN latitudes] AS t
    FROM ellipsoid
),
cone AS (
    SELECT
        e, ln(m[1] / m[2]) / ln(t[1] / t[2]) AS n, 6378137 * m[1] / (n * pow(t[1], n)) AS scale,
        scale * pow(t[3], n) AS origin_radius
    FROM parallels
),
vertices AS (
    SELECT objectid, crs, ring_no, generate_subscripts(ring, 1) AS point_no, unnest(ring) AS point
    FROM (SELECT objectid, crs, generate_subscripts(rings, 1) AS ring_no, unnest(rings) AS ring FROM zone_shapes)
    WHERE crs IN ('EPSG:4326', 'EPSG:2263')
),
polar AS (
    SELECT
        *, (point.x - 984250) * 1200 / 3937 AS east, origin_radius - point.y * 1200 / 3937 AS south,
        pow(sqrt(east * east + south * south) / scale, 1 / n) AS t
    FROM vertices, cone
)
SELECT
    objectid, ring_no::INTEGER AS ring_no, point_no::INTEGER AS point_no,
    CASE crs WHEN 'EPSG:4326' THEN point.x ELSE degrees(atan2(east, south) / n) - 74 END AS longitude,
    CASE crs WHEN 'EPSG:4326' THEN point.y ELSE degrees(list_reduce(
        [0, 0, 0, 0, 0, 0, 0, 0, 0, 0]::DOUBLE[],
        lambda p, step: pi() / 2 - 2 * atan(t * pow((1 - e * sin(p)) / (1 + e * sin(p)), e / 2))
    )) END AS latitude
FROM polar
