"""Data quality checks for the live meter feed: late-arriving trips and gaps in a vendor's messages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    floor,
    lag,
    lit,
    map_from_arrays,
    unix_micros,
    unix_seconds,
)

from tripmart.functions.times import SECONDS_PER_DAY, SECONDS_PER_HOUR, epoch_hour
from tripmart.operators.trips import to_facts, filter_valid_trips
from tripmart.schemas import TRIP_COLUMNS

GRACE_SECONDS = (
    0,
    900,
    1800,
    SECONDS_PER_HOUR,
    6 * SECONDS_PER_HOUR,
    SECONDS_PER_DAY,
    7 * SECONDS_PER_DAY,
)


def deduplicate_feed(feed: DataFrame) -> DataFrame:
    """Deduplicate the feed, keeping each trip's earliest `received_at`, and return the valid trips as facts."""
    trips = feed.groupBy("file_month", *TRIP_COLUMNS).agg(
        F.min("received_at").alias("received_at")
    )
    return to_facts(filter_valid_trips(trips), ["received_at"])


def lateness_by_grace(
    feed: DataFrame, grace_seconds: Sequence[int] = GRACE_SECONDS
) -> DataFrame:
    """Count late-arriving facts per vendor and grace period, evaluating all periods in a single pass.

    The cutoff is the end of the pickup hour plus the grace period. A trip received exactly at the cutoff is late.
    """
    delay_seconds = (
        unix_seconds("received_at")
        - (epoch_hour("pickup_datetime") + 1) * SECONDS_PER_HOUR
    )
    late_counts = {grace: count_if(delay_seconds >= grace) for grace in grace_seconds}
    late_count_map = map_from_arrays(
        lit(list(late_counts)), array(*late_counts.values())
    )
    per_vendor = (
        deduplicate_feed(feed)
        .groupBy("vendor")
        .agg(count("*").alias("trips"), late_count_map.alias("late"))
    )
    per_grace_period = per_vendor.select(
        "vendor", explode("late").alias("grace_seconds", "late_trips"), "trips"
    )
    return per_grace_period.withColumn("late_share", col("late_trips") / col("trips"))


def find_feed_gaps(
    feed: DataFrame, min_gap_seconds: int = SECONDS_PER_HOUR
) -> DataFrame:
    """Find gaps of at least `min_gap_seconds` between messages per vendor code, including unknown and null codes.

    Such a gap cannot fit inside a time bucket of that length, so messages are reduced to each bucket's first and last
    timestamp before the shuffle. Only the buckets are sorted, regardless of a vendor's message volume.
    """
    bucket = floor(unix_seconds("received_at") / min_gap_seconds).alias("slot")
    buckets = feed.groupBy("vendorid", bucket).agg(
        F.min("received_at").alias("first"), F.max("received_at").alias("last")
    )
    previous_received_at = lag("last").over(
        Window.partitionBy("vendorid").orderBy("slot")
    )
    gaps = buckets.select(
        "vendorid",
        previous_received_at.alias("silent_from"),
        col("first").alias("silent_until"),
    )
    gap_seconds = (unix_micros("silent_until") - unix_micros("silent_from")) / 1e6
    return gaps.withColumn("silent_seconds", gap_seconds).filter(
        col("silent_seconds") >= min_gap_seconds
    )
