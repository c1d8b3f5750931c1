"""Key-based upserts and deletes for merging a batch into a table. Keys need not be unique on either side."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    isnull,
    lit,
    sha2,
    struct,
    unhex,
    when,
)
from pyspark.sql.types import StructType

from tripmart.months import collect_distinct_months
from tripmart.operators.joins import broadcast_if_small, is_broadcastable, join_on_keys
from tripmart.operators.positions import (
    has_row_positions,
    with_row_position,
    exclude_positions,
)

# SQL templates that canonicalize values so they serialize identically if and only if they are equal, in any session.
_CANONICAL_SQL_BY_TYPE = {
    "timestamp": "unix_micros({})",
    "string": "hex({})",
    "double": "{} + 0D",
    "float": "{} + 0F",
}


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def row_digest(schema: StructType) -> Column:
    """Return the 32-byte SHA-256 of the columns in `schema`. Nulls hash alike, as do NaNs and signed zeros."""
    canonical_exprs = (
        _CANONICAL_SQL_BY_TYPE.get(field.dataType.typeName(), "{}").format(
            f"`{field.name}`"
        )
        for field in schema
    )
    return unhex(sha2(struct(*map(expr, canonical_exprs)).cast("string"), 256))


def encode_binary_key(column: str) -> Column:
    """Encode a string column as a collision-free binary key. Hex SHA-256 digests are packed to half their size."""
    key = col(column)
    packed_digest = concat(unhex(key), lit(b"\0"))
    raw_bytes = concat(key.cast("binary"), lit(b"\1"))
    return when(key.rlike(r"\A[0-9a-f]{64}\z"), packed_digest).otherwise(raw_bytes)


def delete_matching_keys(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    *,
    nulls_match: bool = False,
    stored: bool = False,
    by_month: bool = False,
) -> DataFrame:
    """Return the target rows whose key is not in the batch. A composite key must match on every column.

    Set `stored` if the target is a direct Parquet scan, so that only keys are shuffled even for a large batch.
    Set `by_month` if all rows with the same key share a `month`, so that months not in the batch skip the shuffle.
    """
    if (
        stored
        and has_row_positions(target)
        and not is_broadcastable(batch.select(*keys))
    ):
        encoded_keys = _encode_string_keys(keys, target, batch)
        positioned = with_row_position(target).withColumns(encoded_keys)
        delete_keys = batch.select(*keys).withColumns(encoded_keys)
        return exclude_positions(
            target,
            join_on_keys(
                positioned, delete_keys, keys, "left_semi", nulls_match=nulls_match
            ),
        )
    if not by_month:
        batch_keys = broadcast_if_small(batch.select(*keys).distinct())
        return join_on_keys(
            target, batch_keys, keys, "left_anti", nulls_match=nulls_match
        )
    batch_keys = broadcast_if_small(
        batch.select(*keys, col("month").alias("_month")).distinct()
    )
    in_batch_months = col("month").isin(collect_distinct_months(batch_keys, "_month"))
    unmatched = join_on_keys(
        target.filter(in_batch_months),
        batch_keys,
        keys,
        "left_anti",
        nulls_match=nulls_match,
    )
    return unmatched.unionByName(target.filter(~in_batch_months | isnull("month")))


def keep_latest_version(df: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    """Return the rows with the highest `version` for each key, including ties."""
    return _drop_superseded(
        df, _latest_versions(df, keys, version), keys, version, nulls_match=False
    )


def upsert_by_key(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    *,
    version: str | None = None,
    nulls_match: bool = False,
    stored: bool = False,
    by_month: bool = False,
) -> DataFrame:
    """Delete the target rows whose key is in the batch, then insert the whole batch, including duplicate keys.

    If `version` is given, `batch` contains multiple batches numbered by that column. The result is the same as applying
    them in ascending order, but the target is merged only once. Null keys never match unless `nulls_match` is set.
    See `delete_matching_keys` for the other options. With `version`, `stored` requires the batch to be a direct
    Parquet scan too.
    """
    if version is None or (
        stored
        and has_row_positions(batch)
        and not is_broadcastable(batch.select(*keys, version))
    ):
        unmatched = delete_matching_keys(
            target,
            batch,
            keys,
            nulls_match=nulls_match,
            stored=stored,
            by_month=by_month,
        )
        if version is not None:
            batch = exclude_positions(
                batch, _superseded_positions(batch, keys, version, nulls_match)
            )
    else:
        latest_versions = _latest_versions(batch, keys, version)
        unmatched = join_on_keys(
            target, latest_versions, keys, "left_anti", nulls_match=nulls_match
        )
        batch = _drop_superseded(batch, latest_versions, keys, version, nulls_match)
    return unmatched.unionByName(batch.select(*target.columns))


def _encode_string_keys(keys: Sequence[str], *dfs: DataFrame) -> dict[str, Column]:
    return {
        key: encode_binary_key(key)
        for key in keys
        if all((key, "string") in df.dtypes for df in dfs)
    }


def _latest_versions(df: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    return broadcast_if_small(df.groupBy(*keys).agg(F.max(version).alias("_latest")))


def _drop_superseded(
    df: DataFrame,
    latest_versions: DataFrame,
    keys: Sequence[str],
    version: str,
    nulls_match: bool,
) -> DataFrame:
    is_superseded = col(version) < col("_latest")
    return join_on_keys(
        df,
        latest_versions,
        keys,
        "left_anti",
        nulls_match=nulls_match,
        where=is_superseded,
    )


def _superseded_positions(
    stored: DataFrame, keys: Sequence[str], version: str, nulls_match: bool
) -> DataFrame:
    positioned = with_row_position(stored).withColumns(
        _encode_string_keys(keys, stored) | {"_version": col(version)}
    )
    latest_versions = positioned.groupBy(*keys).agg(F.max("_version").alias("_latest"))
    return join_on_keys(
        positioned,
        latest_versions,
        keys,
        "left_semi",
        nulls_match=nulls_match,
        where=expr("_version < _latest"),
    )
