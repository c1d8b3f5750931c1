"""Helpers for joining a large DataFrame to a lookup table with few rows per join key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr

from tripmart.workspace import materialize_with_metric

BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024

_ROW_OVERHEAD_BYTES = 32


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Materialize a lookup with a flat schema and add a broadcast hint if its estimated size is within the limit.

    A larger lookup falls back to a shuffle join. Once materialized, it is a table scan rather than an aggregation,
    which is the plan shape adaptive query execution (AQE) needs to split a skewed key on the other side.
    """
    materialized, size_bytes = materialize_with_metric(
        lookup, _estimate_broadcast_bytes(lookup)
    )
    return (
        broadcast(materialized) if size_bytes <= BROADCAST_LIMIT_BYTES else materialized
    )


def is_broadcastable(lookup: DataFrame) -> bool:
    """Return whether `broadcast_if_small` would broadcast `lookup`. Scans it once without materializing it."""
    return (
        lookup.agg(_estimate_broadcast_bytes(lookup)).first()[0] or 0
    ) <= BROADCAST_LIMIT_BYTES


def _estimate_broadcast_bytes(lookup: DataFrame) -> Column:
    lengths = [
        f"ifnull(octet_length(`{name}`), 0)"
        for name, dtype in lookup.dtypes
        if dtype in ("string", "binary")
    ]
    row_bytes = " + ".join(
        [f"{_ROW_OVERHEAD_BYTES + 8 * len(lookup.columns)}L", *lengths]
    )
    return expr(f"sum({row_bytes})")


def join_on_keys(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    nulls_match: bool = False,
    where: Column | None = None,
) -> DataFrame:
    """Equi-join `df` and `lookup` on `keys`, dropping the lookup's copy of the key columns.

    Set `nulls_match` to use null-safe equality. `where` is an additional join condition.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    equality_op = "<=>" if nulls_match else "="
    condition = expr(
        " AND ".join(
            f"`{key}` {equality_op} `{alias}`" for key, alias in key_aliases.items()
        )
    )
    if where is not None:
        condition &= where
    return df.join(lookup.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def filter_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose non-null `keys` occur more than once. Detecting duplicates shuffles only the keys."""
    duplicate_keys = df.groupBy(*keys).count().filter("count > 1").select(*keys)
    return join_on_keys(df, broadcast_if_small(duplicate_keys), keys, "left_semi")
