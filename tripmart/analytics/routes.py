"""Route analytics. A route is an ordered (pickup zone, dropoff zone) pair."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, row_number

from tripmart.functions.numbers import is_finite
from tripmart.functions.times import hour_of_day
from tripmart.operators.joins import broadcast_if_small
from tripmart.operators.quantiles import (
    discrete_quantile,
    interpolated_quantile,
    exact_medians,
    rank_values,
)
from tripmart.operators.zones import (
    build_location_lookup,
    deduplicate_locations,
    with_locations,
    with_straight_miles,
)
from tripmart.schemas import ROUTE_COLUMNS
from tripmart.workspace import materialize

# Tukey's fences, widened slightly so that floating-point error never flags a fare exactly on a fence.
IQR_MULTIPLIER = 1.5
FENCE_MARGIN = 0.001


def filter_non_null_locations(facts: DataFrame) -> DataFrame:
    """Keep trips with non-null pickup and dropoff location ids."""
    return facts.filter(
        "pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL"
    )


def filter_inter_zone_trips(facts: DataFrame) -> DataFrame:
    """Keep trips whose pickup and dropoff zones differ."""
    return facts.filter("pickup_location_id != dropoff_location_id")


def filter_valid_distance(facts: DataFrame) -> DataFrame:
    """Keep trips with a finite, positive distance."""
    return facts.filter(is_finite("trip_distance") & (col("trip_distance") > 0))


def route_matrix(facts: DataFrame) -> DataFrame:
    """Return each route's volume, revenue, share of its origin's trips and exact quantiles of positive durations."""
    ranked_durations = rank_values(
        facts.withColumn("minutes", expr("if(trip_duration > 0, trip_duration, NULL)")),
        ROUTE_COLUMNS,
        "minutes",
        count("*").alias("trips"),
        F.sum("passenger_count").alias("passengers"),
        F.sum("total_amount").alias("revenue"),
    )
    route_stats = ranked_durations.groupBy(*ROUTE_COLUMNS).agg(
        *(F.sum(name).alias(name) for name in ("trips", "passengers", "revenue")),
        interpolated_quantile("minutes", 0.5).alias("median_minutes"),
        interpolated_quantile("minutes", 0.9).alias("p90_minutes"),
    )
    share = (
        col("trips") / F.sum("trips").over(Window.partitionBy("pickup_location_id"))
    ).alias("origin_share")
    return route_stats.select(
        *ROUTE_COLUMNS,
        "trips",
        "passengers",
        "revenue",
        share,
        "median_minutes",
        "p90_minutes",
    )


def find_top_destinations(facts: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the `top_n` most frequent destinations per pickup zone and month, breaking ties by the smaller id."""
    origin_window = Window.partitionBy("month", "pickup_location_id")
    rank = row_number().over(
        origin_window.orderBy(desc("trips"), "dropoff_location_id")
    )
    share = col("trips") / F.sum("trips").over(origin_window)
    return (
        filter_non_null_locations(facts)
        .groupBy("month", *ROUTE_COLUMNS)
        .agg(count("*").alias("trips"))
        .withColumns({"place": rank, "share": share})
        .select(
            "month",
            "pickup_location_id",
            "place",
            "dropoff_location_id",
            "trips",
            "share",
        )
        .filter(col("place") <= top_n)
    )


def compute_detour_ratios(facts: DataFrame, zone_dim: DataFrame) -> DataFrame:
    """Divide the median metered distance by the distance between centroids for each route between two known zones."""
    route_medians = exact_medians(
        filter_valid_distance(filter_inter_zone_trips(facts)),
        ROUTE_COLUMNS,
        "trip_distance",
    )
    return (
        with_straight_miles(route_medians, deduplicate_locations(zone_dim))
        .filter("straight_miles IS NOT NULL")
        .selectExpr(
            *ROUTE_COLUMNS,
            "value_count AS trips",
            "median AS median_miles",
            "straight_miles",
            "try_divide(median, straight_miles) AS detour_ratio",
        )
    )


def compute_borough_speeds(facts: DataFrame, zone_dim: DataFrame) -> DataFrame:
    """Compute the exact median speed per borough pair and UTC pickup hour. Unknown zones get a null borough."""
    timed_trips = filter_valid_distance(facts).filter("trip_duration > 0")
    speeds = with_locations(timed_trips, build_location_lookup(zone_dim)).withColumns(
        {
            "hour": hour_of_day("pickup_datetime"),
            "mph": expr("CAST(trip_distance AS DOUBLE) * 60 / trip_duration"),
        }
    )
    hourly_medians = exact_medians(
        speeds, ["pickup_borough", "dropoff_borough", "hour"], "mph"
    )
    return hourly_medians.withColumnsRenamed(
        {"value_count": "trips", "median": "median_mph"}
    )


def find_fare_outliers(facts: DataFrame) -> DataFrame:
    """Return trips whose fare is outside Tukey's fences for their route and rate code, with the exact quartiles."""
    group_cols = [*ROUTE_COLUMNS, "ratecode"]
    fares = materialize(
        filter_non_null_locations(facts)
        .filter(is_finite("fare_amount"))
        .select("trip_key", *group_cols, "fare_amount")
    )
    q1 = col("q1").cast("double")
    q3 = col("q3").cast("double")
    fence_offset = IQR_MULTIPLIER * (q3 - q1) + FENCE_MARGIN
    fences = broadcast_if_small(
        rank_values(fares, group_cols, "fare_amount")
        .groupBy(*group_cols)
        .agg(
            discrete_quantile("fare_amount", 0.25).alias("q1"),
            discrete_quantile("fare_amount", 0.75).alias("q3"),
            F.min("fare_amount").alias("lowest"),
            F.max("fare_amount").alias("highest"),
        )
        .withColumns({"low_fence": q1 - fence_offset, "high_fence": q3 + fence_offset})
        .filter("lowest < low_fence OR highest > high_fence")
    )
    return (
        fares.join(fences, group_cols)
        .filter("fare_amount NOT BETWEEN low_fence AND high_fence")
        .selectExpr(
            "trip_key",
            *group_cols,
            "fare_amount",
            "q1",
            "q3",
            "if(fare_amount < low_fence, 'low', 'high') AS side",
        )
    )
