"""Gap-based sessionization of pickups per zone.

Spark's session windows would sort all trips for a busy zone in one task. Instead, trips are pre-aggregated to one
interval per zone and half hour, and sessions are partitioned by month. A task therefore sorts at most a few thousand
rows per zone and month.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, count, count_if, lit, unix_micros
from pyspark.sql.streaming import StreamingQuery

from tripmart.functions.times import MICROS_PER_SECOND, epoch_period, utc_midnight
from tripmart.months import collect_distinct_months
from tripmart.operators.joins import broadcast_if_small
from tripmart.plans.lakehouse import Lakehouse
from tripmart.schemas import DATE, DOUBLE, INT, LONG, STRING, TIMESTAMP, make_schema
from tripmart.sinks.tables import MonthPartitionedTable
from tripmart.streaming.ingest import build_fact_stream
from tripmart.streaming.runner import for_each_batch, start_stream
from tripmart.workspace import materialize

SESSION_GAP_SECONDS = 1800

_SESSION_COLUMNS = dict(
    pickup_location_id=INT,
    first_pickup=TIMESTAMP,
    last_pickup=TIMESTAMP,
    trips=LONG,
    revenue=DOUBLE,
)


def build_partial_sessions(facts_df: DataFrame) -> DataFrame:
    """Build one partial session per zone and `SESSION_GAP_SECONDS` bucket, within which no gap can exceed the limit."""
    return (
        facts_df.filter("pickup_location_id IS NOT NULL")
        .groupBy(
            "pickup_location_id",
            "month",
            epoch_period("pickup_datetime", SESSION_GAP_SECONDS),
        )
        .agg(
            F.min("pickup_datetime").alias("first_pickup"),
            F.max("pickup_datetime").alias("last_pickup"),
            count("*").alias("trips"),
            F.sum("total_amount").alias("revenue"),
        )
        .select(*_SESSION_COLUMNS, "month")
    )


def merge_sessions(sessions_df: DataFrame, *partition_columns: str) -> DataFrame:
    """Merge sessions that overlap or are at most `SESSION_GAP_SECONDS` apart, per zone and `partition_columns`."""
    window = Window.partitionBy("pickup_location_id", *partition_columns).orderBy(
        "first_pickup"
    )
    max_previous_end = F.max("last_pickup").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions_df.withColumn(
            "follows_pause",
            ~_is_within_session_gap(max_previous_end, col("first_pickup")),
        )
        .withColumn("spell_no", count_if("follows_pause").over(window))
        .groupBy("pickup_location_id", *partition_columns, "spell_no")
        .agg(
            F.min("first_pickup").alias("first_pickup"),
            F.max("last_pickup").alias("last_pickup"),
            F.sum("trips").alias("trips"),
            F.sum("revenue").alias("revenue"),
        )
        .select(*_SESSION_COLUMNS, *partition_columns)
    )


def read_sessions(lake: Lakehouse) -> DataFrame:
    """Read all sessions, merging those that cross month boundaries (at most two rows per zone and month)."""
    sessions_df = session_table(lake).read()
    month = col("month")
    near_month_start = _is_within_session_gap(utc_midnight(month), col("first_pickup"))
    near_month_boundary = near_month_start | _is_within_session_gap(
        col("last_pickup"), utc_midnight(add_months(month, 1))
    )
    return (
        sessions_df.filter(~near_month_boundary)
        .select(*_SESSION_COLUMNS)
        .union(merge_sessions(sessions_df.filter(near_month_boundary)))
    )


def upsert_sessions(lake: Lakehouse, facts_df: DataFrame, batch_id: str) -> None:
    """Merge new facts with stored sessions within the session gap, rewriting only the affected month partitions.

    Each partition records its last batch ID, so replays are idempotent even if only some partitions were committed.
    """
    table = session_table(lake)
    new_df = materialize(build_partial_sessions(facts_df))
    affected_months = collect_distinct_months(new_df)
    pending_months = sorted(
        set(affected_months)
        - set(
            collect_distinct_months(
                table.read(affected_months).filter(col("batch_id") == batch_id)
            )
        )
    )
    if not pending_months:
        return
    join_keys = ["pickup_location_id", "month"]
    bounds_df = new_df.groupBy(*join_keys).agg(
        F.min("first_pickup").alias("new_from"), F.max("last_pickup").alias("new_until")
    )
    existing_df = table.read(pending_months).join(
        broadcast_if_small(bounds_df), join_keys, "left"
    )
    is_merge_candidate = _is_within_session_gap(
        col("last_pickup"), col("new_from")
    ) & _is_within_session_gap(col("new_until"), col("first_pickup"))
    candidates_df, unchanged_df = (
        existing_df.filter(is_merge_candidate.eqNullSafe(True) == flag).select(
            *new_df.columns
        )
        for flag in (True, False)
    )
    table.replace(
        merge_sessions(candidates_df.union(new_df), "month")
        .union(unchanged_df)
        .withColumn("batch_id", lit(batch_id)),
        pending_months,
    )


def keep_spells(
    lake: Lakehouse, feed: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Update `session_table` from a stream of raw trips. A late trip may cause two stored sessions to merge."""
    writer = for_each_batch(
        build_fact_stream(feed),
        lambda facts_df, batch_id: upsert_sessions(lake, facts_df, batch_id),
    )
    return start_stream(lake, "keep_spells", writer, every)


def session_table(lake: Lakehouse) -> MonthPartitionedTable:
    """Return the table of sessions, which are split at month boundaries."""
    return lake.monthly_table(
        "stream/busy_spells",
        make_schema(**_SESSION_COLUMNS, month=DATE, batch_id=STRING),
    )


def _is_within_session_gap(earlier: Column, later: Column) -> Column:
    return (
        unix_micros(later) - unix_micros(earlier)
        <= SESSION_GAP_SECONDS * MICROS_PER_SECOND
    )
