"""Analytics entry points that read an input directory. For a stored fact table, call the wrapped functions directly."""

from pyspark.sql import DataFrame, SparkSession

from tripmart.analytics import (
    demand,
    estimates,
    fleet,
    geography,
    network,
    revenue,
    routes,
)
from tripmart.operators import bloom
from tripmart.operators.trips import to_facts, filter_valid_trips
from tripmart.plans.datasets import dimension, read_facts
from tripmart.plans.lakehouse import PICKUP_SORT_COLUMNS, Lakehouse
from tripmart.sources.inputs import read_input
from tripmart.workspace import materialize_and_clean_up, materialize, temporary_scratch

SAMPLE_COLUMNS = (
    "month",
    "pickup_location_id",
    "trip_key",
    "pickup_datetime",
    "dropoff_location_id",
    "trip_distance",
    "total_amount",
)


def route_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the origin-destination matrix, with volume, revenue and travel time quantiles per zone pair."""
    return routes.route_matrix(read_facts(spark, data_dir))


def top_destinations_per_zone(
    spark: SparkSession, data_dir: str, *, places: int = 3
) -> DataFrame:
    """Return the most frequent destinations per pickup zone and month."""
    return routes.find_top_destinations(read_facts(spark, data_dir), places)


def route_detour_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratio of metered distance to straight-line distance between zone centroids for each route."""
    return routes.compute_detour_ratios(
        read_facts(spark, data_dir), dimension(spark, data_dir)
    )


def borough_speeds_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median speed per borough pair and hour of day, as a measure of congestion."""
    return routes.compute_borough_speeds(
        read_facts(spark, data_dir), dimension(spark, data_dir)
    )


def route_fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips whose fare is an outlier for their route and rate code."""
    return materialize_and_clean_up(
        spark, lambda: routes.find_fare_outliers(read_facts(spark, data_dir))
    )


def enrich_trips_with_zones(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return `mart/trips_with_zones`, a denormalized dashboard table of trips with both of their zones."""
    enriched_trips = geography.enrich_trips(
        read_facts(spark, data_dir), dimension(spark, data_dir)
    )
    table = Lakehouse(spark, out_dir).monthly_table(
        "mart/trips_with_zones", enriched_trips.schema, PICKUP_SORT_COLUMNS
    )
    table.replace(enriched_trips)
    return table.read()


def pickup_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's pickups per square mile and centroid, for a demand map."""
    return geography.compute_pickup_density(
        read_facts(spark, data_dir), dimension(spark, data_dir)
    )


def neighbour_zone_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs of adjacent zones and the trip counts between them."""
    return geography.compute_neighbour_flows(
        read_facts(spark, data_dir), read_input(spark, data_dir, "zone_shapes")
    )


def hourly_zone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled hourly pickup time series per zone, with lags, for charts and forecasts."""
    return demand.compute_hourly_demand(read_facts(spark, data_dir))


def zone_demand_spikes(
    spark: SparkSession, data_dir: str, *, places: int = 20
) -> DataFrame:
    """Return each month's largest spikes in hourly zone demand, relative to the same hour in previous weeks."""
    return demand.find_demand_spikes(read_facts(spark, data_dir), places)


def monthly_zone_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pickup zone's trip volume and rank, month over month."""
    return demand.compute_monthly_growth(read_facts(spark, data_dir))


def zone_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dropoffs minus pickups per zone and hour, showing cab surpluses and shortages over the day."""
    return fleet.compute_net_flow(read_facts(spark, data_dir))


def next_pickup_waits(
    spark: SparkSession,
    data_dir: str,
    *,
    stretch_seconds: int = fleet.TIME_BUCKET_SECONDS,
) -> DataFrame:
    """Return statistics on the wait from each dropoff to the next pickup in the same zone."""
    return fleet.next_pickup_waits(read_facts(spark, data_dir), stretch_seconds)


def shareable_trips(
    spark: SparkSession,
    data_dir: str,
    *,
    within_seconds: int = 300,
    seats: int = 4,
    stretch_seconds: int = fleet.TIME_BUCKET_SECONDS,
) -> DataFrame:
    """Count the trips that could have been pooled with another trip on the same route at nearly the same time."""
    return fleet.shareable_trips(
        read_facts(spark, data_dir), within_seconds, seats, stretch_seconds
    )


def peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily peak of concurrent trips, a lower bound on the required fleet size."""
    return fleet.compute_peak_concurrency(read_facts(spark, data_dir))


def revenue_cube(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return `mart/revenue_cube`: totals for every grouping set of month, vendor, rate and payment type."""
    return Lakehouse(spark, out_dir).store(
        "mart/revenue_cube", revenue.revenue_cube(read_facts(spark, data_dir))
    )


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue with a 7-day moving average, month-to-date total and week-over-week ratio."""
    return revenue.compute_daily_trend(read_facts(spark, data_dir))


def tip_amounts_per_2_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tip totals and tip rates per two-hour slot and payment type."""
    return revenue.aggregate_tips_by_slot(read_facts(spark, data_dir))


def net_revenue_after_reversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue net of refunds. Reads raw trips because cleaning drops refunds but keeps their charges."""
    return revenue.compute_net_revenue(read_input(spark, data_dir, "raw_trips"))


def approx_distinct_trips(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write compact monthly sketches to `mart/trip_sketches` and use them to estimate distinct trips and routes."""
    sketch_table = Lakehouse(spark, out_dir).monthly_table(
        "mart/trip_sketches", estimates.MONTHLY_SKETCHES_SCHEMA
    )
    sketch_table.replace(estimates.build_monthly_sketches(read_facts(spark, data_dir)))
    return estimates.estimate_distinct_counts(sketch_table.read())


def approx_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of `total_amount` per pickup zone."""
    return estimates.estimate_total_quantiles(read_facts(spark, data_dir))


def approx_heavy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent (route, two-hour slot) pairs across the full history, using bounded memory."""
    return estimates.find_heavy_hitter_routes(read_facts(spark, data_dir))


def screen_reissue_keys(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a Bloom filter of loaded keys to `mart/key_filter` and flag the reissued keys that may already be loaded.

    Only key membership matters, so both inputs skip the cost of row-level deduplication.
    """
    loaded_facts = to_facts(
        filter_valid_trips(read_input(spark, data_dir, "raw_trips"))
    )
    reissued_facts = to_facts(
        filter_valid_trips(read_input(spark, data_dir, "reissued_trips"))
    )
    bloom_table = Lakehouse(spark, out_dir).monthly_table(
        "mart/key_filter", bloom.BLOOM_FILTER_SCHEMA, ["word_no"]
    )
    with temporary_scratch(spark):
        bloom_table.replace(bloom.build_bloom_filter(loaded_facts, "trip_key"))
    reissued_keys = reissued_facts.select("month", "trip_key").distinct()
    return bloom.probe_bloom_filter(
        reissued_keys, "trip_key", bloom_table.read(), "maybe_loaded"
    ).drop("month")


def stratified_trip_sample(
    spark: SparkSession, data_dir: str, *, one_in: int = 100
) -> DataFrame:
    """Return a deterministic sample of trips stratified by month and pickup zone, with sampling weights."""
    trips = read_facts(spark, data_dir).select(*SAMPLE_COLUMNS)
    return materialize_and_clean_up(
        spark, lambda: estimates.stratified_sample(materialize(trips), one_in)
    )


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's PageRank centrality in the trip graph."""
    return network.compute_zone_page_rank(read_facts(spark, data_dir))


def fastest_zone_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the travel time matrix: the shortest travel time between all reachable pairs of zones."""
    return network.find_fastest_paths(read_facts(spark, data_dir))


def zone_flow_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's borough and service area, a community of zones that trips tend to stay within."""
    return network.detect_service_areas(
        read_facts(spark, data_dir), dimension(spark, data_dir)
    )
