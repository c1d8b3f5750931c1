"""Filter Parquet rows by file and row index, so that selecting rows only requires shuffling their keys.

The selection is joined back as a bitmap with one bit per row, and the full rows stay in the tasks that read them.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, xxhash64

from tripmart.operators.joins import broadcast_if_small

POSITION_COLUMNS = ("_file", "_row")

_WORDS_PER_BLOCK = 16


def has_row_positions(df: DataFrame) -> bool:
    """Return whether `df` still exposes the `_metadata` column of its file source."""
    try:
        df.metadataColumn("_metadata")
    except AnalysisException:
        return False
    return True


def with_row_position(df: DataFrame) -> DataFrame:
    """Add `POSITION_COLUMNS` to a direct Parquet scan."""
    return df.withColumns(
        {"_file": xxhash64("_metadata.file_path"), "_row": col("_metadata.row_index")}
    )


def filter_by_positions(df: DataFrame, positions: DataFrame) -> DataFrame:
    """Return the rows of a Parquet scan whose `POSITION_COLUMNS` match a row in `positions`."""
    return _flag_positions(df, positions).filter("_is_chosen").drop("_is_chosen")


def exclude_positions(df: DataFrame, positions: DataFrame) -> DataFrame:
    """Return the rows of a Parquet scan whose `POSITION_COLUMNS` match no row in `positions`."""
    return _flag_positions(df, positions).filter("NOT _is_chosen").drop("_is_chosen")


def _flag_positions(df: DataFrame, positions: DataFrame) -> DataFrame:
    block = expr(f"_row div {64 * _WORDS_PER_BLOCK}")
    block_keys = ["_file", "_block"]
    word_no = f"_row div 64 % {_WORDS_PER_BLOCK}"
    bit_mask = "shiftleft(1L, int(_row % 64))"
    words = (
        expr(f"bit_or(if({word_no} = {i}, {bit_mask}, 0L)) AS _word{i}")
        for i in range(_WORDS_PER_BLOCK)
    )
    bitmaps = (
        positions.select(*POSITION_COLUMNS, block.alias("_block"))
        .repartition(*block_keys)
        .groupBy(*block_keys)
        .agg(*words)
    )
    word_cases = " ".join(f"WHEN {i} THEN _word{i}" for i in range(_WORDS_PER_BLOCK))
    is_selected = expr(
        f"(ifnull(CASE {word_no} {word_cases} END, 0L) & {bit_mask}) != 0 AS _is_chosen"
    )
    joined = (
        with_row_position(df)
        .withColumn("_block", block)
        .join(broadcast_if_small(bitmaps), block_keys, "left")
    )
    return joined.select(*(f"`{name}`" for name in df.columns), is_selected)
