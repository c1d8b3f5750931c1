"""End-to-end pipeline that builds every layer, from the three raw inputs to the five reports."""

from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.types import ArrayType

from tripmart.months import Months, month_range, collect_distinct_months
from tripmart.operators.merging import union_all
from tripmart.operators.polygons import with_named_system
from tripmart.plans.lakehouse import Lakehouse
from tripmart.plans.reporting import refresh_reports
from tripmart.plans.trip_loads import load_trips
from tripmart.plans.zone_loads import load_dimension
from tripmart.schemas import LONG, STRING, TIMESTAMP, make_schema
from tripmart.sinks.tables import WriteResult
from tripmart.sources.inputs import read_input
from tripmart.workspace import create_small_dataframe, run_concurrently

RUN_LOG_SCHEMA = make_schema(
    finished_at=TIMESTAMP,
    path=STRING,
    rows_written=LONG,
    size_bytes=LONG,
    column_names=ArrayType(STRING),
)


def build_all_layers(
    lake: Lakehouse,
    raw_df: DataFrame,
    lookup_df: DataFrame,
    shapes_df: DataFrame,
    months: Months,
    resolve_crs: Callable[[DataFrame], DataFrame] = with_named_system,
) -> list[WriteResult]:
    """Build all 15 tables, each from its stored upstream tables, and log the writes to `audit/run_log`.

    Trips and zones are independent and load concurrently. If either load fails, the reports are left unchanged.
    `resolve_crs` derives the coordinate system from the `crs` column of the shapes.
    """

    def load_zones() -> list[WriteResult]:
        bronze_results = [
            lake.bronze_zones.replace(lookup_df),
            lake.bronze_geometry.replace(shapes_df),
        ]
        return bronze_results + load_dimension(
            lake, lake.bronze_zones.read(), resolve_crs(lake.bronze_geometry.read())
        )

    trip_results, zone_results = run_concurrently(
        lake.spark, lambda: load_trips(lake, raw_df, months), load_zones
    )
    write_results = trip_results + zone_results + refresh_reports(lake)

    now = datetime.now(UTC)
    log_entries = [
        (now, result.path, result.row_count, result.size_bytes, result.columns)
        for result in write_results
    ]
    lake.table("audit/run_log", RUN_LOG_SCHEMA).append(
        create_small_dataframe(lake.spark, log_entries, RUN_LOG_SCHEMA)
    )
    return write_results


def stored_row_counts(lake: Lakehouse) -> DataFrame:
    """Return the row count of each of the 15 tables. Counts come from Parquet footers; no column data is read."""
    tables = [
        *(lake.bronze_trips, lake.bronze_zones, lake.bronze_geometry),
        *(lake.silver_trips, lake.silver_zones, lake.silver_geometry),
        *(
            lake.gold_facts,
            lake.gold_dimension,
            lake.warehouse_facts,
            lake.warehouse_dimension,
        ),
        *lake.reports.values(),
    ]
    count_dfs = []
    for table in tables:
        layer, name = map(lit, lake.name_of(table.path))
        count_dfs.append(
            table.read()
            .select(layer, name, count("*"))
            .toDF("layer", "table_name", "row_count")
        )
    return union_all(count_dfs)


def run_all_layers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    first_month: str | None = None,
    last_month: str | None = None,
) -> DataFrame:
    """Build bronze, silver, gold, warehouse and reports for a month range (default: all) and return table row counts.

    Rerunning against the same storage is idempotent.
    """
    raw_df, lookup_df, shapes_df = (
        read_input(spark, data_dir, name)
        for name in ("raw_trips", "zone_lookup", "zone_shapes")
    )
    lake = Lakehouse(spark, out_dir)
    build_all_layers(
        lake,
        raw_df,
        lookup_df,
        shapes_df,
        month_range(first_month, last_month)
        or collect_distinct_months(raw_df, "file_month"),
    )
    return stored_row_counts(lake)
