"""Sketch-based approximate aggregations and deterministic stratified sampling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat_ws,
    count,
    expr,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnan,
    lit,
    percentile_approx,
    spark_partition_id,
    substring,
)

from tripmart.analytics.routes import filter_non_null_locations
from tripmart.functions.times import hour_of_day, two_hour_range
from tripmart.operators.joins import broadcast_if_small, join_on_keys
from tripmart.operators.ordering import with_running_aggregates
from tripmart.schemas import BINARY, DATE, LONG, ROUTE_COLUMNS, make_schema

MONTHLY_SKETCHES_SCHEMA = make_schema(
    month=DATE, trips=LONG, key_sketch=BINARY, route_sketch=BINARY
)

# 2^14 registers: about 8 kB per sketch, with a standard error of 0.8%.
_HLL_PRECISION = 14
# Gives a relative rank error of 1/1000.
_QUANTILE_ACCURACY = 1000
# Uses 2^15 counters, so the count error is at most 3.5 / 2^15 (about 0.0001) of all trips.
_MAX_TRACKED_ITEMS = 24_000
_MERGE_TASKS = 256


def build_monthly_sketches(facts: DataFrame) -> DataFrame:
    """Return the exact trip count and HyperLogLog sketches of trip keys and routes for each month."""
    route_id = expr(
        "shiftleft(CAST(pickup_location_id AS BIGINT), 32) | (dropoff_location_id & 4294967295)"
    )
    return facts.groupBy("month").agg(
        count("*").alias("trips"),
        hll_sketch_agg("trip_key", _HLL_PRECISION).alias("key_sketch"),
        hll_sketch_agg(route_id, _HLL_PRECISION).alias("route_sketch"),
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct keys and routes per month and for `all` months from the output of `build_monthly_sketches`."""
    agg_exprs = (
        expr("ifnull(sum(trips), 0) AS trips"),
        hll_sketch_estimate(hll_union_agg("key_sketch")).alias("distinct_keys"),
        hll_sketch_estimate(hll_union_agg("route_sketch")).alias("distinct_routes"),
    )
    monthly_counts = sketches.groupBy(
        expr("left(CAST(month AS STRING), 7) AS period")
    ).agg(*agg_exprs)
    return monthly_counts.unionByName(
        sketches.agg(lit("all").alias("period"), *agg_exprs)
    )


def estimate_total_quantiles(facts: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 of `total_amount` per pickup zone. Each estimate is an observed value."""
    quantiles = percentile_approx("total_amount", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY)
    return (
        facts.filter(~isnan("total_amount"))
        .groupBy("pickup_location_id")
        .agg(count("*").alias("trips"), quantiles.alias("totals"))
        .selectExpr(
            "pickup_location_id",
            "trips",
            "totals[0] AS p50",
            "totals[1] AS p90",
            "totals[2] AS p99",
        )
    )


def find_heavy_hitter_routes(facts: DataFrame, min_share: float = 0.0004) -> DataFrame:
    """Find the (route, two-hour slot) pairs with at least `min_share` of all trips, using a frequent-items sketch.

    Counts are never underestimated and are overestimated by at most about 0.0001 of all trips. There are no false
    negatives, but pairs just below the threshold may be included. Each task builds one sketch, and the sketches are
    merged in two stages.
    """
    item = concat_ws(
        ",", *ROUTE_COLUMNS, two_hour_range(hour_of_day("pickup_datetime"))
    )
    merged_sketch = (
        filter_non_null_locations(facts)
        .select(
            item.alias("item"),
            (spark_partition_id() % _MERGE_TASKS).alias("merge_task"),
        )
        .groupBy("merge_task")
        .agg(
            expr(f"approx_top_k_accumulate(item, {_MAX_TRACKED_ITEMS}) AS sketch"),
            count("*").alias("trips"),
        )
        # Without a grouping key, Spark's sketch merge fails on empty partitions.
        .groupBy(lit("all"))
        .agg(
            expr(f"approx_top_k_combine(sketch, {_MAX_TRACKED_ITEMS}) AS sketch"),
            F.sum("trips").alias("trips"),
        )
    )
    return (
        merged_sketch.selectExpr(
            "trips", f"inline(approx_top_k_estimate(sketch, {_MAX_TRACKED_ITEMS}))"
        )
        .filter(col("count") >= floor(col("trips") * min_share))
        .selectExpr(
            "CAST(split_part(item, ',', 1) AS INT) AS pickup_location_id",
            "CAST(split_part(item, ',', 2) AS INT) AS dropoff_location_id",
            "split_part(item, ',', 3) AS time_range",
            "count AS estimated_trips",
        )
    )


def stratified_sample(facts: DataFrame, sampling_interval: int = 100) -> DataFrame:
    """Return a deterministic sample stratified by month and pickup zone, with a sampling `weight` for each row.

    For a stratum with n distinct keys, keep all rows of the ceil(n / `sampling_interval`) smallest keys. Keys are
    hashes, so the sample is unbiased. Bucketing by their first two hex digits spreads the ranking of a large stratum
    over 256 tasks.
    """
    strata_cols = ["month", "pickup_location_id"]
    distinct_keys = (
        facts.select(*strata_cols, "trip_key").distinct().withColumn("keys", lit(1))
    )
    cutoffs = (
        with_running_aggregates(
            distinct_keys,
            strata_cols,
            "trip_key",
            substring("trip_key", 1, 2),
            ["keys"],
        )
        .withColumn("chosen", ceil(col("keys_overall") / sampling_interval))
        .filter("ifnull(keys_before, 0) + 1 = chosen")
        .selectExpr(
            *strata_cols, "trip_key AS last_key", "keys_overall / chosen AS weight"
        )
    )
    with_cutoff = join_on_keys(
        facts, broadcast_if_small(cutoffs), strata_cols, nulls_match=True
    )
    return with_cutoff.filter("trip_key <= last_key").drop("last_key")
