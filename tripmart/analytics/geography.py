"""Geospatial analytics: zone enrichment, pickup density and flows between adjacent zones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    expr,
    greatest,
    least,
    sort_array,
    try_divide,
)

from tripmart.analytics.routes import filter_inter_zone_trips
from tripmart.operators.zones import (
    PLACE_COLUMNS,
    build_location_lookup,
    deduplicate_locations,
    with_locations,
)
from tripmart.schemas import ROUTE_COLUMNS

SQUARE_FEET_PER_SQUARE_MILE = 5280 * 5280


def enrich_trips(facts: DataFrame, zone_dim: DataFrame) -> DataFrame:
    """Add the names and centroids of the pickup and dropoff zones, returning exactly one row per fact row."""
    fact_cols = ["month", "trip_key", "pickup_datetime", *ROUTE_COLUMNS, "total_amount"]
    zone_cols = (
        f"{prefix}_{name}" for prefix in ("pickup", "dropoff") for name in PLACE_COLUMNS
    )
    return with_locations(facts, build_location_lookup(zone_dim)).select(
        *fact_cols, *zone_cols
    )


def compute_pickup_density(facts: DataFrame, zone_dim: DataFrame) -> DataFrame:
    """Return each zone's centroid, the total area of its distinct shapes and its pickups per square mile."""
    square_miles = (F.sum("shape_area") / SQUARE_FEET_PER_SQUARE_MILE).alias(
        "square_miles"
    )
    pickup_counts = facts.groupBy(col("pickup_location_id").alias("location_id")).agg(
        count("*").alias("trips")
    )
    return (
        deduplicate_locations(zone_dim.distinct(), square_miles)
        .drop("borough")
        .join(pickup_counts, "location_id", "left")
        .fillna(0, "trips")
        .withColumn("trips_per_square_mile", try_divide("trips", "square_miles"))
    )


def find_zone_neighbours(shapes: DataFrame) -> DataFrame:
    """Return the pairs of location ids that share a boundary segment, with the number of shared segments.

    Adjacent zones have identical vertices along their border, so grouping by segment avoids comparing polygons.
    Segments are counted per set of zones before exploding into pairs, so only pairs in the result are generated.
    """
    valid_shapes = shapes.filter("locationid IS NOT NULL AND crs IS NOT NULL")
    rings = valid_shapes.selectExpr("crs", "locationid", "explode(rings) AS ring")
    segments_expr = "zip_with(ring, slice(ring, 2, size(ring)), (start, stop) -> struct(start, stop))"
    shared_borders = (
        rings.selectExpr(
            "crs", "locationid", f"inline({segments_expr}) AS (start, stop)"
        )
        .filter("start != stop")
        .groupBy("crs", least("start", "stop"), greatest("start", "stop"))
        .agg(sort_array(collect_set("locationid")).alias("owners"))
        .filter("size(owners) > 1")
        .groupBy("owners")
        .agg(count("*").alias("segments"))
    )
    return (
        shared_borders.selectExpr("*", "posexplode(owners) AS (place, location_a)")
        .selectExpr(
            "location_a",
            "explode(slice(owners, place + 2, size(owners))) AS location_b",
            "segments",
        )
        .groupBy("location_a", "location_b")
        .agg(F.sum("segments").alias("shared_segments"))
    )


def compute_neighbour_flows(facts: DataFrame, shapes: DataFrame) -> DataFrame:
    """Count the trips in each direction for every pair of adjacent zones."""
    flows = (
        filter_inter_zone_trips(facts)
        .groupBy(
            least(*ROUTE_COLUMNS).alias("location_a"),
            greatest(*ROUTE_COLUMNS).alias("location_b"),
        )
        .agg(
            expr("count_if(pickup_location_id < dropoff_location_id) AS trips_a_to_b"),
            expr("count_if(pickup_location_id > dropoff_location_id) AS trips_b_to_a"),
        )
    )
    neighbour_flows = find_zone_neighbours(shapes).join(
        flows, ["location_a", "location_b"], "left"
    )
    return neighbour_flows.fillna(0, ["trips_a_to_b", "trips_b_to_a"])
