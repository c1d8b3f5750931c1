"""Distributed sorting, row numbering and running aggregates that avoid moving a whole table or group into one task."""

import json
from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc_nulls_last,
    from_json,
    isnull,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)
from pyspark.sql.types import NumericType

from tripmart.workspace import materialize


def sort_rows(rows: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Sort rows globally. The order of ties is unspecified.

    Unlike `orderBy`, this salts ties with their source partition ID, so even a heavily skewed value is spread across
    many tasks. Unlike a random salt, the partition ID sends a row to the same partition when a task is retried.
    """
    range_partitioned = rows.withColumn(
        "_origin", spark_partition_id()
    ).repartitionByRange(*order, "_origin")
    return range_partitioned.drop("_origin").sortWithinPartitions(*order)


def number_rows(
    rows: DataFrame, order: Sequence[Column | str], name: str, first: int = 1
) -> DataFrame:
    """Prepend a column `name` of consecutive row numbers in the given order, starting at `first`."""
    return number_sorted_rows(sort_rows(rows, order), name, first)


def number_sorted_rows(
    rows: DataFrame, name: str, first: int = 1, codec: str | None = None
) -> DataFrame:
    """Like `number_rows`, but for input that is already sorted.

    Rows are numbered within each partition and materialized. Each partition's numbers are then offset by the row count
    of the preceding partitions. Only one summary row per partition is collected to the driver.
    """
    index_cols = {
        "_part": spark_partition_id(),
        "_place": monotonically_increasing_id(),
    }
    indexed = materialize(rows.withColumns(index_cols), codec)
    partition_stats = sorted(
        indexed.groupBy("_part").agg(F.min("_place"), count("*")).collect()
    )
    starts = accumulate(
        (row_count for _, _, row_count in partition_stats), initial=first
    )
    offsets = {
        partition_id: start - min_id
        for (partition_id, min_id, _), start in zip(partition_stats, starts)
    }
    offset_array = from_json(
        lit(json.dumps([*map(offsets.get, range(max(offsets, default=0) + 1))])),
        "array<long>",
    )
    return indexed.select(
        (col("_place") + offset_array[col("_part")]).alias(name), *rows.columns
    )


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Column | str,
    bucket: Column,
    columns: Sequence[str],
    agg_func: Callable[[Column | str], Column] = F.sum,
) -> DataFrame:
    """Add `<column>_before` and `<column>_overall` for each of `columns`.

    `_before` aggregates the preceding rows in the group, and is null if there are none. `_overall` aggregates the
    whole group. `agg_func` must be `F.sum`, `F.min` or `F.max`, and `order` must be unique within a group.

    A plain window would sort each group in a single task. Instead, groups are split by `bucket`, which must be
    non-decreasing in `order`. Each bucket gets a leading carry row holding the aggregate of the preceding buckets, so
    buckets can be scanned independently.
    """
    bucketed = rows.withColumn("_band", bucket)
    # Include these so the carry rows need the same input columns as the data rows and Spark computes `rows` only once.
    extra_cols = [
        field.name
        for field in rows.drop(*keys, *columns).schema
        if isinstance(field.dataType, NumericType)
    ]
    subtotals = bucketed.groupBy(*keys, "_band").agg(
        *(agg_func(name).alias(name) for name in columns),
        *(F.max(name).alias(name) for name in extra_cols),
    )
    group_window = Window.partitionBy(*keys)
    preceding_buckets = group_window.orderBy("_band").rowsBetween(
        Window.unboundedPreceding, -1
    )
    carry_rows = subtotals.select(
        *keys,
        *extra_cols,
        "_band",
        lit(True).alias("_is_carry"),
        *(agg_func(name).over(preceding_buckets).alias(name) for name in columns),
        *(
            agg_func(name).over(group_window).alias(f"{name}_overall")
            for name in columns
        ),
    )
    preceding_rows = (
        Window.partitionBy(*keys, "_band")
        .orderBy(desc_nulls_last("_is_carry"), order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    before_cols = {
        f"{name}_before": agg_func(name).over(preceding_rows) for name in columns
    }
    overall_cols = {
        f"{name}_overall": F.first(f"{name}_overall").over(preceding_rows)
        for name in columns
    }
    return (
        bucketed.unionByName(carry_rows, allowMissingColumns=True)
        .withColumns(before_cols | overall_cols)
        .filter(isnull("_is_carry"))
        .select(*rows.columns, *before_cols, *overall_cols)
    )
