"""Coordinate reference systems (CRS), represented as a struct column so that the CRS can vary per row.

Supports geographic coordinates in degrees and the ellipsoidal Lambert conformal conic; any other CRS yields null.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, regexp_extract, struct, when

# EPSG:2263, the Long Island state plane in US feet. Angles are in degrees, false easting and northing in feet.
_LONG_ISLAND_FEET_CRS = dict(
    semi_major_axis=6378137.0,
    inverse_flattening=298.257222101,
    metres_per_unit=1200 / 3937,
    scale_factor=1.0,
    first_parallel=40 + 40 / 60,
    second_parallel=41 + 2 / 60,
    origin_latitude=40 + 10 / 60,
    central_meridian=-74.0,
    false_easting=984250.0,
    false_northing=0.0,
)

_WKT_NAME_PATTERN = r'\s*\[\s*"[^"]*"\s*,'
_WKT_VALUE_PATTERN = r"\s*([-+.\deE]+)\s*"


def crs_from_epsg(code: Column) -> Column:
    """Return the CRS struct for an EPSG code. Only `EPSG:4326` and `EPSG:2263` are supported."""
    parameters = (
        lit(value).alias(name) for name, value in _LONG_ISLAND_FEET_CRS.items()
    )
    return when(
        code.isin("EPSG:4326", "EPSG:2263"),
        struct((code == "EPSG:2263").alias("is_conic"), *parameters),
    )


def crs_from_wkt(wkt: Column) -> Column:
    """Parse the CRS struct from well-known text (WKT), such as a shapefile's `.prj`."""

    def extract_number(pattern: str, group: int = 1) -> Column:
        return regexp_extract(wkt, f"(?is){pattern}", group).try_cast("double")

    def extract_parameter(name: str) -> Column:
        return extract_number(rf'PARAMETER\s*\[\s*"{name}"\s*,{_WKT_VALUE_PATTERN}')

    spheroid_pattern = (
        f"SPHEROID{_WKT_NAME_PATTERN}{_WKT_VALUE_PATTERN},{_WKT_VALUE_PATTERN}"
    )
    origin_latitude = extract_parameter("Latitude_Of_Origin")
    first_parallel = coalesce(extract_parameter("Standard_Parallel_1"), origin_latitude)
    is_conic = wkt.rlike(
        r'(?is)\A\W*PROJCS.*PROJECTION\s*\[\s*"Lambert_Conformal_Conic(_[12]SP)?"'
    )
    is_geographic = wkt.rlike(r"(?i)\A\W*GEOGCS")
    # The first UNIT in the WKT is the angular unit; the last is the linear unit of the projected axes.
    uses_degrees = (
        F.abs(
            extract_number(f"UNIT{_WKT_NAME_PATTERN}{_WKT_VALUE_PATTERN}")
            - math.radians(1)
        )
        < 1e-6
    )
    uses_greenwich = (
        coalesce(
            extract_number(f"PRIMEM{_WKT_NAME_PATTERN}{_WKT_VALUE_PATTERN}"), lit(0.0)
        )
        == 0
    )
    crs = struct(
        is_conic.alias("is_conic"),
        extract_number(spheroid_pattern, 1).alias("semi_major_axis"),
        extract_number(spheroid_pattern, 2).alias("inverse_flattening"),
        extract_number(rf"\A.*UNIT{_WKT_NAME_PATTERN}{_WKT_VALUE_PATTERN}").alias(
            "metres_per_unit"
        ),
        coalesce(extract_parameter("Scale_Factor"), lit(1.0)).alias("scale_factor"),
        first_parallel.alias("first_parallel"),
        coalesce(extract_parameter("Standard_Parallel_2"), first_parallel).alias(
            "second_parallel"
        ),
        origin_latitude.alias("origin_latitude"),
        extract_parameter("Central_Meridian").alias("central_meridian"),
        coalesce(extract_parameter("False_Easting"), lit(0.0)).alias("false_easting"),
        coalesce(extract_parameter("False_Northing"), lit(0.0)).alias("false_northing"),
    )
    return when((is_conic | is_geographic) & uses_degrees & uses_greenwich, crs)
