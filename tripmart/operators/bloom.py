"""A distributed Bloom filter, stored as a table with one filter per month.

Each key sets a few bits of a single 64-bit word (a blocked Bloom filter; Putze, Sanders and Singler, 2007). Building
is therefore an aggregation and probing an equi-join, so the filter scales with the data and never has to fit on one
machine. At about four bytes per key, the false positive rate is below 1%.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    ceil,
    coalesce,
    expr,
    pmod,
    xxhash64,
)

from tripmart.operators.joins import broadcast_if_small
from tripmart.schemas import DATE, LONG, make_schema
from tripmart.workspace import materialize

BLOOM_FILTER_SCHEMA = make_schema(month=DATE, word_count=LONG, word_no=LONG, bits=LONG)

_KEYS_PER_WORD = 4
_BITS_PER_KEY = 6


def build_bloom_filter(df: DataFrame, key: str) -> DataFrame:
    """Build a Bloom filter over the `key` column for each `month`. All-zero words are omitted."""
    hashes = materialize(df.select("month", xxhash64(key).alias("key_hash")))
    word_count = ceil(approx_count_distinct("key_hash") / _KEYS_PER_WORD).alias(
        "word_count"
    )
    return (
        hashes.join(
            broadcast_if_small(hashes.groupBy("month").agg(word_count)), "month"
        )
        .groupBy("month", "word_count", pmod("key_hash", "word_count").alias("word_no"))
        .agg(bit_or(_bit_mask()).alias("bits"))
    )


def probe_bloom_filter(
    df: DataFrame, key: str, bloom_filter: DataFrame, output_col: str
) -> DataFrame:
    """Add a boolean `output_col` that is false only if the row's `key` is definitely not in its month's filter."""
    filter_sizes = broadcast_if_small(
        bloom_filter.select("month", "word_count").distinct()
    )
    # For months without a filter, join on the full hash. It matches nothing and avoids skew on a null join key.
    word_no = coalesce(pmod("key_hash", "word_count"), "key_hash")
    return (
        df.join(filter_sizes, "month", "left")
        .withColumn("key_hash", xxhash64(key))
        .withColumns({"word_no": word_no, "mask": _bit_mask()})
        .join(bloom_filter.drop("word_count"), ["month", "word_no"], "left")
        .select(*df.columns, expr("bits & mask <=> mask").alias(output_col))
    )


def _bit_mask() -> Column:
    bits = (
        expr(f"shiftleft(1L, CAST(xxhash64(key_hash, {seed}) & 63 AS INT))")
        for seed in range(_BITS_PER_KEY)
    )
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
