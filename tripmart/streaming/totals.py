"""Streaming aggregations over raw trips.

Running totals are kept in Spark's state store. Each batch writes the updated totals rather than deltas, so late trips
are counted and batch replays are idempotent.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, window
from pyspark.sql.streaming import StreamingQuery

from tripmart.functions.times import utc_month
from tripmart.operators.reports import WAREHOUSE_TIME_ZONE, monthly_totals
from tripmart.operators.trips import rename_columns
from tripmart.operators.zones import build_location_lookup, with_locations
from tripmart.plans.lakehouse import Lakehouse
from tripmart.plans.reporting import publish_reports
from tripmart.quality.deliveries import reject_rates
from tripmart.schemas import (
    DATE,
    DOUBLE,
    FLOAT,
    INT,
    LONG,
    STRING,
    TIMESTAMP,
    TRIP_COLUMNS,
    make_schema,
)
from tripmart.sinks.tables import MonthPartitionedTable, SnapshotTable
from tripmart.streaming.ingest import build_fact_stream, deduplicate_stream
from tripmart.streaming.runner import for_each_batch, start_stream
from tripmart.workspace import materialize

_REFUND_KEY_COLUMNS = dict(
    vendorid=INT,
    pickup_datetime=TIMESTAMP,
    dropoff_datetime=TIMESTAMP,
    pickup_location_id=INT,
    dropoff_location_id=INT,
    amount=FLOAT,
)
# Partition value for refunds with a null pickup time.
_NULL_MONTH_SENTINEL = date(1970, 1, 1)


def keep_reports(
    lake: Lakehouse,
    feed: DataFrame,
    every: str | None = None,
    day_zone: str = WAREHOUSE_TIME_ZONE,
) -> StreamingQuery:
    """Overwrite the five report tables after each batch. Zone names come from the warehouse dimension table."""
    totals_df = monthly_totals(build_fact_stream(feed), day_zone)
    writer = for_each_batch(
        totals_df,
        lambda snapshot_df, _: publish_reports(lake, materialize(snapshot_df)),
    )
    return start_stream(lake, "keep_reports", writer.outputMode("complete"), every)


def reject_rate_table(lake: Lakehouse) -> SnapshotTable:
    """Return the table of cumulative validation failures per file month and vendor code."""
    count_columns = dict.fromkeys(
        ("row_count", "bad_code", "bad_time", "bad_measure", "rejected"), LONG
    )
    return lake.table(
        "stream/reject_rates",
        make_schema(file_month=DATE, vendorid=INT, **count_columns, reject_rate=DOUBLE),
    )


def keep_reject_rates(
    lake: Lakehouse, feed: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Overwrite `reject_rate_table` after each batch. All rows are counted, including duplicates."""
    writer = for_each_batch(
        reject_rates(feed),
        lambda snapshot_df, _: reject_rate_table(lake).replace(snapshot_df),
    )
    return start_stream(lake, "keep_reject_rates", writer.outputMode("complete"), every)


def borough_window_table(lake: Lakehouse) -> MonthPartitionedTable:
    """Return the table of trip counts and revenue per pickup borough over two-hour windows with a one-hour slide."""
    columns = dict(
        window_start=TIMESTAMP,
        borough=STRING,
        window_end=TIMESTAMP,
        trips=LONG,
        revenue=DOUBLE,
    )
    return lake.monthly_table(
        "stream/borough_windows", make_schema(**columns, month=DATE), ["window_start"]
    )


def keep_borough_windows(
    lake: Lakehouse, feed: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert window totals into `borough_window_table`, using the warehouse dimension's boroughs as of query start."""
    windows_df = (
        with_locations(
            build_fact_stream(feed),
            build_location_lookup(lake.warehouse_dimension.read()),
            ends=["pickup"],
        )
        .groupBy(
            window("pickup_datetime", "2 hours", "1 hour"),
            col("pickup_borough").alias("borough"),
        )
        .agg(count("*").alias("trips"), F.sum("total_amount").alias("revenue"))
        .selectExpr(
            "window.start AS window_start",
            "borough",
            "window.end AS window_end",
            "trips",
            "revenue",
        )
        .withColumn("month", utc_month("window_start"))
    )
    table = borough_window_table(lake)
    keys = ["window_start", "borough"]
    writer = for_each_batch(
        windows_df,
        lambda updates_df, _: table.upsert(updates_df, keys, nulls_match=True),
    )
    return start_stream(
        lake, "keep_borough_windows", writer.outputMode("update"), every
    )


def refund_table(lake: Lakehouse) -> MonthPartitionedTable:
    """Return the table of refunded trips with their `reversals` and `charges` counts."""
    schema = make_schema(
        **_REFUND_KEY_COLUMNS, reversals=LONG, charges=LONG, month=DATE
    )
    return lake.monthly_table("stream/refunds", schema, ["pickup_datetime"])


def keep_refunds(
    lake: Lakehouse, feed: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert the reversal and charge counts of refunded trips into `refund_table`.

    Aggregating both row types by the same key matches them regardless of arrival order or delay, without generating
    row pairs as a stream-stream join would.
    """
    nonzero_df = feed.select(*TRIP_COLUMNS).filter(
        "total_amount != 0 AND NOT isnan(total_amount)"
    )
    refunds_df = (
        rename_columns(deduplicate_stream(nonzero_df))
        .withColumn("amount", F.abs("total_amount").cast("float"))
        .groupBy(*_REFUND_KEY_COLUMNS)
        .agg(
            expr("count_if(total_amount < 0) AS reversals"),
            expr("count_if(total_amount > 0) AS charges"),
        )
        .filter("reversals > 0")
        .withColumn(
            "month", coalesce(utc_month("pickup_datetime"), lit(_NULL_MONTH_SENTINEL))
        )
    )
    table = refund_table(lake)
    keys = list(_REFUND_KEY_COLUMNS)
    writer = for_each_batch(
        refunds_df,
        lambda updates_df, _: table.upsert(updates_df, keys, nulls_match=True),
    )
    return start_stream(lake, "keep_refunds", writer.outputMode("update"), every)
