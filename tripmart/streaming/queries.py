"""Entry points that replay the tables in an input folder through the streaming jobs.

Each table is split into `deliveries` chunks, and the query restarts between them. Results do not depend on the number
of chunks. Rerunning with the same `out_dir` processes only new files. Missing warehouse tables are seeded first. To
consume a live landing folder instead, pass the result of `read_parquet_stream` to the underlying job.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, lit, unix_seconds
from pyspark.sql.streaming import StreamingQuery

from tripmart.functions.times import utc_midnight
from tripmart.plans import datasets
from tripmart.plans.lakehouse import Lakehouse
from tripmart.plans.reporting import read_reports
from tripmart.sources.inputs import read_input
from tripmart.streaming import ingest, spells, totals
from tripmart.streaming.closed_hours import HourlyCounts, sent_second
from tripmart.streaming.runner import DEFAULT_DELIVERIES, replay


def stream_clean_trips(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Clean incoming trips, append them to a month-partitioned fact table and return its contents."""
    lake = Lakehouse(spark, out_dir)
    replay(
        lake, read_input(spark, data_dir, "raw_trips"), ingest.append_facts, deliveries
    )
    return ingest.read_streamed_facts(lake)


def stream_upsert_reissues(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Upsert reissued trips and return the warehouse facts. Reissues may span batches or arrive out of order."""
    lake = Lakehouse(spark, out_dir)
    datasets.seed_facts(lake.warehouse_facts, data_dir)
    replay(
        lake,
        read_input(spark, data_dir, "reissued_trips"),
        ingest.upsert_corrections,
        deliveries,
    )
    return lake.warehouse_facts.read().drop("month")


def stream_csv_landing(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Load trip CSV lines as they arrive and return per-file ingestion metrics."""
    lake = Lakehouse(spark, out_dir)
    replay(
        lake,
        read_input(spark, data_dir, "trip_csv_lines"),
        ingest.land_csv_lines,
        deliveries,
    )
    return ingest.read_file_ledger(lake)


def stream_reports(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Refresh the five report tables from a stream of raw trips and return them as one DataFrame."""
    lake = Lakehouse(spark, out_dir)
    datasets.seed_table(lake.warehouse_dimension, datasets.dimension, data_dir)
    replay(
        lake, read_input(spark, data_dir, "raw_trips"), totals.keep_reports, deliveries
    )
    return read_reports(lake)


def stream_reject_rates(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Monitor data quality with running counts of validation failures per file month and vendor code."""
    lake = Lakehouse(spark, out_dir)
    replay(
        lake,
        read_input(spark, data_dir, "raw_trips"),
        totals.keep_reject_rates,
        deliveries,
    )
    return totals.reject_rate_table(lake).read()


def stream_sliding_borough_revenue(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Aggregate trip counts and revenue per pickup borough over two-hour windows with a one-hour slide."""
    lake = Lakehouse(spark, out_dir)
    datasets.seed_table(lake.warehouse_dimension, datasets.dimension, data_dir)
    replay(
        lake,
        read_input(spark, data_dir, "raw_trips"),
        totals.keep_borough_windows,
        deliveries,
    )
    return totals.borough_window_table(lake).read().drop("month")


def stream_match_reversals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Match streaming refunds to the charges they reverse, regardless of arrival order."""
    lake = Lakehouse(spark, out_dir)
    replay(
        lake, read_input(spark, data_dir, "raw_trips"), totals.keep_refunds, deliveries
    )
    return totals.refund_table(lake).read().drop("month")


def stream_zone_busy_spells(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Sessionize pickups per zone, starting a new session after a gap of more than 30 minutes."""
    lake = Lakehouse(spark, out_dir)
    replay(
        lake, read_input(spark, data_dir, "raw_trips"), spells.keep_spells, deliveries
    )
    return spells.read_sessions(lake)


def stream_closed_zone_hours(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    grace_seconds: int = HourlyCounts.grace_seconds,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Emit each zone's hourly pickup count once, when the window closes, and route late trips to a side table.

    A record's arrival time is when the cab sends it: at dropoff, or a day later if it is flagged as store-and-forward.
    Returns the on-time and late trip counts per zone and hour, and whether that window is closed.
    """
    lake = Lakehouse(spark, out_dir)

    def close_hours(lake: Lakehouse, feed: DataFrame) -> StreamingQuery:
        return HourlyCounts(lake, grace_seconds).start(feed)

    def normalize_send_time(raw_df: DataFrame) -> Column:
        date_bounds = F.min("file_month"), add_months(F.max("file_month"), 1)
        start, end = map(
            lit,
            raw_df.select(
                *(unix_seconds(utc_midnight(day)) for day in date_bounds)
            ).first(),
        )
        return (sent_second() - start) / (end.cast("long") - start)

    replay(
        lake,
        read_input(spark, data_dir, "raw_trips"),
        close_hours,
        deliveries,
        normalize_send_time,
    )
    return HourlyCounts(lake, grace_seconds).account()
