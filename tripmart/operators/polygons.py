"""Reprojection and centroids for polygon features with `rings` and coordinate reference system (`system`) columns.

Rings are exploded into vertices or edges so the arithmetic runs in generated code, which is many times faster than
higher-order array functions. The conic projection formulas follow Snyder, "Map Projections: A Working Manual", USGS
Professional Paper 1395, chapter 15. No datum shift is applied.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from tripmart.functions.projections import crs_from_wkt, crs_from_epsg
from tripmart.workspace import repartition_for_fanout

# An area this small, relative to the products it was summed from, is treated as floating-point noise.
_FLOAT_TOLERANCE = 1e-10

# Coefficients of sin(2k * latitude) in the conformal-to-geodetic latitude series, in terms of the third flattening n
# (Karney, "On auxiliary latitudes", 2024). Five terms are accurate to double precision.
_LATITUDE_SERIES = (
    "n * (2 + n * (-2 / 3 + n * (-2 + n * (116 / 45 + n * 26 / 45))))",
    "pow(n, 2) * (7 / 3 + n * (-8 / 5 + n * (-227 / 45 + n * 2704 / 315)))",
    "pow(n, 3) * (56 / 15 + n * (-136 / 35 - n * 1262 / 105))",
    "pow(n, 4) * (4279 / 630 - n * 332 / 35)",
    "pow(n, 5) * 4174 / 315",
)


def with_named_system(features: DataFrame) -> DataFrame:
    """Add a `system` column with the CRS for the EPSG code in `crs`, or null if it is unsupported."""
    return features.withColumn("system", _crs_from_name())


def with_described_system(features: DataFrame, wkt: str = "crs_text") -> DataFrame:
    """Add a `system` column with the CRS parsed from the well-known text in column `wkt`, or null if unsupported."""
    return features.withColumn("system", _crs_from_wkt(wkt))


def reproject_polygons(features: DataFrame, *id_cols: str) -> DataFrame:
    """Reproject to `longitude` and `latitude`, returning one row per vertex with 1-based `ring_no` and `point_no`.

    Features without a supported CRS are dropped.
    """
    # Use an outer explode, or Catalyst would infer a filter on `rings` with every projection parameter inlined.
    vertices = (
        _with_projection_params(features, id_cols)
        .selectExpr(*id_cols, "cone", "posexplode_outer(rings) AS (ring_index, ring)")
        .selectExpr(
            *id_cols, "cone", "ring_index", "posexplode(ring) AS (point_index, point)"
        )
    )
    return _with_lon_lat(vertices, "point").selectExpr(
        *id_cols,
        "ring_index + 1 AS ring_no",
        "point_index + 1 AS point_no",
        "point_x AS longitude",
        "point_y AS latitude",
    )


def polygon_centroids(features: DataFrame, *id_cols: str) -> DataFrame:
    """Compute the planar, area-weighted centroid of each feature in degrees.

    The centroid is null if the feature has no rings, no area or an unsupported CRS. `id_cols` are kept in the output
    and must uniquely identify each feature. Holes are subtracted because their winding order is opposite to the outer
    rings. Coordinates are taken relative to the feature's minimum point to limit floating-point cancellation. The only
    shuffle happens up front: it spreads features from compact files across tasks and keeps each feature's edges in one
    partition.
    """
    with_origin = _with_projection_params(features, id_cols).selectExpr(
        "*", "array_min(flatten(rings)) AS origin"
    )
    edges = (
        _with_lon_lat(repartition_for_fanout(with_origin, *id_cols), "origin")
        .selectExpr("*", "explode_outer(rings) AS ring")
        .selectExpr(
            "*",
            "inline_outer(arrays_zip(ring, slice(ring, 2, size(ring)))) AS (start, stop)",
        )
    )
    moments = _with_lon_lat(edges, "start", "stop").selectExpr(
        *id_cols,
        "origin_x",
        "origin_y",
        "start_x - origin_x AS x1",
        "start_y - origin_y AS y1",
        "stop_x - origin_x AS x2",
        "stop_y - origin_y AS y2",
        "x1 * y2 - x2 * y1 AS swept",
    )
    divisor = f"if(abs(sum(swept)) > {_FLOAT_TOLERANCE} * sum(abs(x1 * y2) + abs(x2 * y1)), 3 * sum(swept), NULL)"
    return moments.groupBy(*id_cols).agg(
        expr(f"min(origin_x) + sum((x1 + x2) * swept) / {divisor} AS longitude"),
        expr(f"min(origin_y) + sum((y1 + y2) * swept) / {divisor} AS latitude"),
    )


def unprojected_centroids(features: DataFrame, *id_cols: str) -> DataFrame:
    """Compute the centroid `(x, y)` of each feature in its source coordinates, regardless of CRS."""
    as_geographic = features.withColumn("system", crs_from_epsg(lit("EPSG:4326")))
    return polygon_centroids(as_geographic, *id_cols).withColumnsRenamed(
        {"longitude": "x", "latitude": "y"}
    )


def _with_projection_params(features: DataFrame, id_cols: tuple[str, ...]) -> DataFrame:
    """Return `rings` (null for an unusable CRS) and the projection parameters `cone` (null for a geographic CRS)."""

    def isometric_latitude(latitude: str) -> str:
        return f"(atanh(sin(radians({latitude}))) - e * atanh(e * sin(radians({latitude}))))"

    def parallel_radius(latitude: str) -> str:
        return f"try_divide(cos(radians({latitude})), sqrt(1 - pow(e * sin(radians({latitude})), 2)))"

    params = features.select(*id_cols, "rings", "system.*").selectExpr(
        "*",
        "ifnull(try_divide(1, 2 * nullif(inverse_flattening, 0) - 1), 0) AS n",
        "try_divide(2 * sqrt(n), 1 + n) AS e",
        f"{parallel_radius('first_parallel')} AS first_radius",
        f"{parallel_radius('second_parallel')} AS second_radius",
        f"{isometric_latitude('first_parallel')} AS first_isometric",
        f"try_divide(ln(first_radius) - ln(second_radius), {isometric_latitude('second_parallel')} - first_isometric) AS secant",
        "nullif(ifnull(secant, sin(radians(first_parallel))), 0) AS convergence",
        "try_divide(semi_major_axis * scale_factor, metres_per_unit) AS axis",
        "axis * first_radius / convergence * exp(convergence * first_isometric) AS equator_radius",
        f"false_northing + equator_radius * exp(-convergence * {isometric_latitude('origin_latitude')}) AS apex_y",
        "is_conic AND apex_y + central_meridian IS NOT NULL AS has_cone",
    )
    series = ", ".join(
        f"{coefficient} AS term_{order}"
        for order, coefficient in enumerate(_LATITUDE_SERIES, start=1)
    )
    cone = f"struct(false_easting AS apex_x, apex_y, central_meridian, convergence, equator_radius, {series})"
    return params.selectExpr(
        *id_cols,
        "if(has_cone OR NOT is_conic, rings, NULL) AS rings",
        f"if(has_cone, {cone}, NULL) AS cone",
    )


def _with_lon_lat(df: DataFrame, *point_cols: str) -> DataFrame:
    """Add longitude `<point>_x` and latitude `<point>_y` for each column in `point_cols`."""
    exprs = []
    for point in point_cols:
        east, south, conformal = (
            f"{point}_{suffix}" for suffix in ("east", "south", "conformal")
        )
        radius = f"try_divide(sqrt({east} * {east} + {south} * {south}), abs(cone.equator_radius))"
        series = (
            f"cone.term_{k} * sin({2 * k} * {conformal})"
            for k in range(1, len(_LATITUDE_SERIES) + 1)
        )
        exprs += [
            f"sign(cone.convergence) * ({point}.x - cone.apex_x) AS {east}",
            f"sign(cone.convergence) * (cone.apex_y - {point}.y) AS {south}",
            f"pi() / 2 - 2 * atan(pow({radius}, 1 / cone.convergence)) AS {conformal}",
            f"if(cone IS NULL, {point}.x, cone.central_meridian + degrees(atan2({east}, {south})) / cone.convergence)"
            f" AS {point}_x",
            f"if(cone IS NULL, {point}.y, degrees({' + '.join(series)} + {conformal})) AS {point}_y",
        ]
    return df.selectExpr("*", *exprs)


@cache
def _crs_from_name() -> Column:
    return crs_from_epsg(col("crs"))


@cache
def _crs_from_wkt(wkt: str) -> Column:
    return crs_from_wkt(col(wkt))
