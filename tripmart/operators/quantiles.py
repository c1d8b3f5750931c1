"""Exact quantiles for groups of any size.

Spark's `percentile` holds all distinct values of a group in the memory of one task. Instead, `rank_values` computes
the rank range of each distinct value across many tasks, and the aggregates below select values by rank:

    rank_values(trips, ["zone"], "fare").groupBy("zone").agg(interpolated_quantile("fare", 0.5))
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, count, floor, lit, when

from tripmart.functions.numbers import BAND_WIDTH, magnitude_band
from tripmart.operators.ordering import with_running_aggregates


def rank_values(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    *extra_aggs: Column,
    bucket_width: float = BAND_WIDTH
) -> DataFrame:
    """Return one row per group and distinct value, with `first_rank`, `last_rank` and the group's `value_count`.

    Ranks are 1-based. Null values get a row but no rank. `extra_aggs` are additional aggregates over each value's rows,
    so other group measures can be computed in the same pass. Values are ranked in buckets of relative width
    `bucket_width`, so by default a group whose values span a factor of ten is spread over a thousand tasks.
    """
    value_counts = df.groupBy(*keys, value_col).agg(
        count(value_col).alias("copies"), *extra_aggs
    )
    preceding_count = coalesce("copies_before", lit(0))
    return (
        with_running_aggregates(
            value_counts,
            keys,
            value_col,
            magnitude_band(value_col, bucket_width),
            ["copies"],
        )
        .withColumns(
            {
                "first_rank": preceding_count + 1,
                "last_rank": preceding_count + col("copies"),
            }
        )
        .withColumnRenamed("copies_overall", "value_count")
        .drop("copies", "copies_before")
    )


def discrete_quantile(value_col: str, fraction: float) -> Column:
    """Aggregate `rank_values` output to the value at rank `ceil(fraction * n)` among the group's n values."""
    return _value_at_rank(value_col, ceil(col("value_count") * fraction))


def interpolated_quantile(value_col: str, fraction: float) -> Column:
    """Aggregate `rank_values` output to the linearly interpolated quantile at position `fraction * (n - 1)`."""
    position = (col("value_count") - 1) * fraction
    lower = _value_at_rank(value_col, floor(position) + 1).cast("double")
    upper = _value_at_rank(value_col, ceil(position) + 1).cast("double")
    return when(lower == upper, lower).otherwise(
        lower + (upper - lower) * F.max(position - floor(position))
    )


def exact_medians(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return one row per group with its `value_count` and exact `median`."""
    return (
        rank_values(df, keys, value_col)
        .groupBy(*keys)
        .agg(
            F.max("value_count").alias("value_count"),
            interpolated_quantile(value_col, 0.5).alias("median"),
        )
    )


def _value_at_rank(value_col: str, rank: Column) -> Column:
    return F.max(
        when(rank.between(col("first_rank"), col("last_rank")), col(value_col))
    )
