"""Fleet utilization metrics: net flow per zone, wait times, ride-sharing potential and peak concurrency.

These metrics compare trips that are close in time. To avoid self-joins, events are aggregated per timestamp and
partitioned into time buckets, and each bucket is scanned once.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    date_add,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    map_from_entries,
    sequence,
    struct,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
    xxhash64,
)

from tripmart.analytics.routes import filter_non_null_locations
from tripmart.functions.times import (
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    epoch_period,
    hour_of_day,
    utc_date,
    utc_midnight,
)
from tripmart.operators.ordering import with_running_aggregates
from tripmart.schemas import ROUTE_COLUMNS

TIME_BUCKET_SECONDS = 2 * SECONDS_PER_HOUR


def build_zone_events(facts: DataFrame) -> DataFrame:
    """Unpivot trips into pickup and dropoff events `(location_id, instant, is_pickup)`, dropping null locations."""
    stack_args = "pickup_location_id, pickup_datetime, true, dropoff_location_id, dropoff_datetime, false"
    return facts.selectExpr(
        f"stack(2, {stack_args}) AS (location_id, instant, is_pickup)"
    ).filter("location_id IS NOT NULL")


def compute_net_flow(facts: DataFrame) -> DataFrame:
    """Compute dropoffs minus pickups per zone for all 24 UTC hours, with a running total over the day."""
    running_window = Window.partitionBy("location_id").orderBy("hour")
    return (
        build_zone_events(facts)
        .groupBy("location_id", hour_of_day("instant").alias("hour"))
        .agg(
            expr(
                "struct(count_if(is_pickup) AS pickups, count_if(NOT is_pickup) AS dropoffs) AS counts"
            )
        )
        .groupBy("location_id")
        .agg(map_from_entries(collect_list(struct("hour", "counts"))).alias("by_hour"))
        .withColumn("hour", expr("explode(sequence(0, 23))"))
        .selectExpr(
            "location_id",
            "hour",
            "by_hour[hour].pickups AS pickups",
            "by_hour[hour].dropoffs AS dropoffs",
        )
        .fillna(0)
        .withColumn("net_flow", expr("dropoffs - pickups"))
        .withColumn("running_net", F.sum("net_flow").over(running_window))
    )


def next_pickup_waits(
    facts: DataFrame, bucket_seconds: int = TIME_BUCKET_SECONDS
) -> DataFrame:
    """Aggregate the wait from each dropoff to the zone's next pickup, however much later, by zone and UTC hour.

    The as-of join is implemented as a running minimum of pickup times over each zone's events in descending time
    order. A task scans at most `bucket_seconds` of a zone's events; the bucket size does not affect the result.
    """
    events = (
        build_zone_events(facts)
        .groupBy("location_id", unix_micros("instant").alias("micros"))
        .agg(
            expr("count_if(NOT is_pickup) AS dropoffs"),
            bool_or("is_pickup").alias("has_pickup"),
        )
        .selectExpr(
            "location_id",
            "micros",
            "dropoffs",
            "if(has_pickup, micros, NULL) AS pickup",
        )
    )
    time_desc = -col("micros")
    bucket = _time_bucket(time_desc, bucket_seconds)
    with_next_pickup = with_running_aggregates(
        events, ["location_id"], time_desc, bucket, ["pickup"], F.min
    )
    matched_dropoffs = expr("sum(if(wait IS NULL, 0, dropoffs))")
    return (
        with_next_pickup.filter("dropoffs > 0")
        .withColumn("wait", (col("pickup_before") - col("micros")) / MICROS_PER_SECOND)
        .groupBy("location_id", hour_of_day(timestamp_micros("micros")).alias("hour"))
        .agg(
            F.sum("dropoffs").alias("dropoffs"),
            matched_dropoffs.alias("answered"),
            try_divide(expr("sum(wait * dropoffs)"), matched_dropoffs).alias(
                "mean_wait_seconds"
            ),
            F.max("wait").alias("max_wait_seconds"),
        )
    )


def shareable_trips(
    facts: DataFrame,
    within_seconds: int = 300,
    seats: int = 4,
    bucket_seconds: int = TIME_BUCKET_SECONDS,
) -> DataFrame:
    """Count the trips that could have shared a cab with another trip, per month and pickup zone.

    Two trips match if they have different keys, the same route, pickups at most `within_seconds` apart and a combined
    passenger count of at most `seats`. Each route is partitioned into buckets of `bucket_seconds`, and pickups near a
    boundary are replicated to the adjacent bucket. Matches are counted as the difference of two running totals, so
    the cost does not depend on the number of matches.
    """
    tolerance_micros = within_seconds * MICROS_PER_SECOND
    micros = col("micros")
    party_size = col("passenger_count")
    # Given the route, pickup time and passenger count, these columns determine the trip key. Only the existence of
    # another key matters, so the distinct key count is capped at 2.
    other_key_cols = (xxhash64("vendor"), col("dropoff_datetime"), col("total_amount"))
    keys_differ = greatest(
        *(F.min(column) != F.max(column) for column in other_key_cols)
    )
    buckets = sequence(
        _time_bucket(micros - tolerance_micros, bucket_seconds),
        _time_bucket(micros + tolerance_micros, bucket_seconds),
    )
    departures = (
        filter_non_null_locations(facts)
        .groupBy(
            "month",
            *ROUTE_COLUMNS,
            unix_micros("pickup_datetime").alias("micros"),
            "passenger_count",
        )
        .agg(
            F.count("*").alias("trips"),
            when(keys_differ, 2).otherwise(1).alias("parties"),
        )
        .withColumn("stretch", explode(buckets))
    )

    route_window = Window.partitionBy(*ROUTE_COLUMNS, "stretch").orderBy("micros")
    through_range_end = route_window.rangeBetween(
        Window.unboundedPreceding, tolerance_micros
    )
    before_range_start = route_window.rangeBetween(
        Window.unboundedPreceding, -tolerance_micros - 1
    )
    counts_by_max_size = (
        expr(f"sum(if(passenger_count <= {size}, parties, 0))")
        for size in range(seats + 1)
    )
    counts_in_range = array(
        *(
            count.over(through_range_end)
            - coalesce(count.over(before_range_start), lit(0))
            for count in counts_by_max_size
        )
    )
    self_match_count = (party_size <= seats // 2).cast("int")
    return (
        departures.withColumn(
            "has_partner", get(counts_in_range, seats - party_size) > self_match_count
        )
        .filter(col("stretch") == _time_bucket(micros, bucket_seconds))
        .groupBy("month", "pickup_location_id")
        .agg(
            F.sum("trips").alias("trips"),
            expr("sum(if(has_partner, trips, 0)) AS shareable_trips"),
        )
        .withColumn("share", expr("shareable_trips / trips"))
    )


def compute_peak_concurrency(facts: DataFrame) -> DataFrame:
    """Return the peak number of concurrent trips per UTC date and the earliest timestamp of that peak.

    A trip is active over the half-open interval [pickup, dropoff). Trips are split at midnight so that the sweep line
    can process each date independently.
    """
    start = greatest("pickup_datetime", utc_midnight("trip_date"))
    stop = least("dropoff_datetime", utc_midnight(date_add("trip_date", 1)))
    deltas = (
        facts.filter("dropoff_datetime > pickup_datetime")
        .withColumn(
            "trip_date",
            explode(
                sequence(utc_date("pickup_datetime"), utc_date("dropoff_datetime"))
            ),
        )
        .select("trip_date", start.alias("start"), stop.alias("stop"))
        .filter("start < stop")
        .selectExpr("trip_date", "stack(2, start, 1, stop, -1) AS (instant, change)")
        .groupBy("trip_date", "instant")
        .agg(F.sum("change").alias("change"))
    )
    running_totals = with_running_aggregates(
        deltas, ["trip_date"], "instant", epoch_period("instant", 600), ["change"]
    )
    return (
        running_totals.groupBy("trip_date")
        .agg(
            expr(
                "min(struct(-(ifnull(change_before, 0) + change) AS depth, instant)) AS peak"
            )
        )
        .selectExpr("trip_date", "-peak.depth AS peak_trips", "peak.instant AS peak_at")
    )


def _time_bucket(micros: Column, bucket_seconds: int) -> Column:
    return floor(micros / (bucket_seconds * MICROS_PER_SECOND))
