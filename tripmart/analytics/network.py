"""Graph analytics with zones as nodes and the trips between them as edges."""

from pyspark.sql import DataFrame

from tripmart.analytics.routes import filter_inter_zone_trips
from tripmart.operators.communities import find_communities
from tripmart.operators.graphs import page_rank, shortest_paths
from tripmart.operators.quantiles import exact_medians
from tripmart.operators.zones import deduplicate_locations
from tripmart.schemas import ROUTE_COLUMNS
from tripmart.workspace import materialize


def build_flow_edges(facts: DataFrame) -> DataFrame:
    """Build directed edges from pickup zone to dropoff zone, weighted by trip count."""
    return (
        filter_inter_zone_trips(facts)
        .groupBy(*ROUTE_COLUMNS)
        .count()
        .toDF("source", "target", "weight")
    )


def compute_zone_page_rank(facts: DataFrame) -> DataFrame:
    """Compute each zone's PageRank: its stationary probability in a random walk weighted by trip count."""
    return page_rank(build_flow_edges(facts)).toDF("location_id", "score")


def find_fastest_paths(facts: DataFrame) -> DataFrame:
    """Compute all-pairs shortest travel times between connected zones, weighting edges by median route duration."""
    timed_trips = filter_inter_zone_trips(facts).filter("trip_duration > 0")
    edges = materialize(
        exact_medians(timed_trips, ROUTE_COLUMNS, "trip_duration")
        .drop("value_count")
        .toDF("source", "target", "weight")
    )
    paths = shortest_paths(edges).join(
        edges.withColumnRenamed("weight", "direct"), ["source", "target"], "left"
    )
    return paths.toDF(
        "from_location_id", "to_location_id", "best_minutes", "direct_minutes"
    )


def detect_service_areas(facts: DataFrame, zone_dim: DataFrame) -> DataFrame:
    """Run community detection on the trip graph and return each zone's community and borough.

    Communities are initialized from the boroughs and only improvements are accepted, so the result partitions the
    graph at least as well as the boroughs do.
    """
    boroughs = materialize(
        deduplicate_locations(zone_dim).selectExpr(
            "location_id AS node", "borough AS label"
        )
    )
    communities = find_communities(build_flow_edges(facts), start=boroughs)
    return communities.join(boroughs, "node", "left").selectExpr(
        "node AS location_id", "label AS borough", "community"
    )
