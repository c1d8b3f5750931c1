"""Compact the small files left by frequent appends to a fact table into a few large, sorted files."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    expr,
    input_file_name,
    isnull,
    lag,
    struct,
    when,
)

from tripmart import files
from tripmart.functions.trips import trip_key
from tripmart.months import Months, month_range, lookup_by_month
from tripmart.operators.merging import encode_binary_key
from tripmart.operators.ordering import number_rows
from tripmart.operators.positions import POSITION_COLUMNS, with_row_position
from tripmart.plans.lakehouse import Lakehouse
from tripmart.schemas import FACT_SCHEMA
from tripmart.sinks.tables import MonthPartitionedTable
from tripmart.workspace import temporary_scratch

ROWS_PER_FILE = 1_000_000

# A total ordering, expressed both as sort columns and as a single sort key.
_SORT_COLUMNS = ("month", "pickup_datetime", *POSITION_COLUMNS)
_SORT_KEY_SQL = (
    "array(bigint(unix_date(month)), unix_micros(pickup_datetime), _file, _row)"
)


def compact(
    table: MonthPartitionedTable,
    months: Months = None,
    rows_per_file: int = ROWS_PER_FILE,
) -> list[date]:
    """Compact the selected months that have too many, oversized or overlapping files, and return those months.

    Each is rewritten into the fewest files `rows_per_file` allows, with non-overlapping pickup time ranges. The sort
    order is staged and counted first; a row count mismatch raises `RuntimeError` before anything is overwritten.
    """
    row_counts = _find_months_to_compact(table, months, rows_per_file)
    if not row_counts:
        return []
    with temporary_scratch(table.spark):
        stored = with_row_position(table.read(list(row_counts)))
        staged_df = number_rows(
            stored.select(*_SORT_COLUMNS), _SORT_COLUMNS, "place", first=0
        )
        month_stats = (
            staged_df.groupBy("month")
            .agg(count("*").alias("trips"), F.min("place").alias("first"))
            .collect()
        )
        if {row.month: row.trips for row in month_stats} != row_counts:
            raise RuntimeError(f"{table.path} changed while it was being compacted")
        offset_in_month = col("place") - lookup_by_month(
            {row.month: row.first for row in month_stats}
        )
        boundary_rows = (
            staged_df.filter(offset_in_month % rows_per_file == 0)
            .selectExpr("place", _SORT_KEY_SQL)
            .collect()
        )
        lower_bounds = [sort_key for _, sort_key in sorted(boundary_rows)]
        numbered_df = stored.withColumn(
            "_file_no", expr(_file_number_sql(lower_bounds))
        ).drop(*POSITION_COLUMNS)
        table.replace(
            _repartition_by_file(numbered_df, len(lower_bounds)),
            list(row_counts),
            clustered=True,
        )
    return sorted(row_counts)


def _file_number_sql(
    lower_bounds: Sequence[Sequence[int | None]], first: int = 0
) -> str:
    """Build SQL that finds a row's file number by binary search over each file's lowest `_SORT_KEY_SQL` value."""
    if len(lower_bounds) == 1:
        return str(first)
    mid = len(lower_bounds) // 2
    bound = ", ".join(
        "NULL" if part is None else f"{part}L" for part in lower_bounds[mid]
    )
    left_sql = _file_number_sql(lower_bounds[:mid], first)
    right_sql = _file_number_sql(lower_bounds[mid:], first + mid)
    return f"if({_SORT_KEY_SQL} < array({bound}), {left_sql}, {right_sql})"


def _repartition_by_file(df: DataFrame, num_files: int) -> DataFrame:
    """Repartition by `_file_no`. `trip_key` is half a fact row's size, so shuffle it only if it can't be recomputed."""
    if not set(FACT_SCHEMA) <= set(df.schema.toNullable()):
        return df.repartitionById(num_files, "_file_no")
    mismatched_key = when(~col("trip_key").eqNullSafe(trip_key()), struct("trip_key"))
    shuffled_df = (
        df.withColumn("_odd", mismatched_key)
        .drop("trip_key")
        .repartitionById(num_files, "_file_no")
    )
    return shuffled_df.withColumn(
        "trip_key", when(isnull("_odd"), trip_key()).otherwise(col("_odd.trip_key"))
    )


def describe_files(table: MonthPartitionedTable, months: Months = None) -> DataFrame:
    """Return trip count, distinct key count, revenue, file count and maximum rows per file for each non-empty month."""
    stored = table.read(months)
    metrics_df = stored.groupBy("month").agg(
        count("*").alias("trips"),
        count_distinct(encode_binary_key("trip_key")).alias("distinct_keys"),
        F.sum("total_amount").alias("revenue"),
    )
    file_aggs = count("*").alias("data_files"), F.max("rows").alias("largest_file_rows")
    return metrics_df.join(
        _file_key_ranges(stored).groupBy("month").agg(*file_aggs), "month"
    )


def compact_warehouse(
    spark: SparkSession,
    lake_dir: str,
    *,
    first_month: str | None = None,
    last_month: str | None = None,
    rows_per_file: int = ROWS_PER_FILE,
) -> DataFrame:
    """Compact the warehouse fact table for a month range (default: all) and return the resulting file statistics."""
    table = Lakehouse(spark, lake_dir).warehouse_facts
    months = month_range(first_month, last_month)
    compact(table, months, rows_per_file)
    return describe_files(table, months)


def _file_key_ranges(stored: DataFrame) -> DataFrame:
    pickup_bounds = F.min("pickup_datetime").alias("first"), F.max(
        "pickup_datetime"
    ).alias("last")
    by_file = stored.withColumn("file", input_file_name()).groupBy("month", "file")
    return by_file.agg(count("*").alias("rows"), *pickup_bounds)


def _find_months_to_compact(
    table: MonthPartitionedTable, months: Months, rows_per_file: int
) -> dict[date, int]:
    """Return row counts for the months to compact. Order within files is not checked, as every load sorts its files."""
    overlaps = col("first") < lag("last").over(
        Window.partitionBy("month").orderBy("first", "last")
    )
    month_stats_df = (
        _file_key_ranges(table.read(months))
        .withColumn("is_faulty", overlaps | (col("rows") > 2 * rows_per_file))
        .groupBy("month")
        .agg(F.sum("rows"), count("*"), bool_or("is_faulty"))
    )
    return {
        month: row_count
        for month, row_count, num_non_empty_files, has_bad_layout in month_stats_df.collect()
        if has_bad_layout
        or len(_list_data_files(table, month))
        > min(num_non_empty_files, -(-row_count // rows_per_file))
    }


def _list_data_files(table: MonthPartitionedTable, month: date) -> Sequence[str]:
    return [
        name
        for name in files.list_child_names(table.spark, table.folder(month))
        if name.endswith(".parquet")
    ]
