"""Read and parse trip CSV files as `(file_path, line_no, line_text)` rows, where line 1 is the header."""

from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    expr,
    floor,
    from_csv,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    struct,
    substring,
)

from tripmart.functions.parsing import parse_text
from tripmart.operators.ordering import with_running_aggregates
from tripmart.schemas import (
    OPERATIONAL_TRIP_SCHEMA,
    TRIP_COLUMNS,
    TRIP_CSV_LINES_SCHEMA,
    schema_to_dict,
)

_STRING_SCHEMA_DDL = ", ".join(f"{name} STRING" for name in TRIP_COLUMNS)
_FIELD_PATTERN = r'(?:"[^"]*+")*+[^,]*+'
_EXPECTED_FIELDS_PATTERN = (
    rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{0,{len(TRIP_COLUMNS) - 1}}}"
)
_SPLIT_BYTES = 64 * 1024 * 1024


def scan_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read all text files under `path` as numbered lines. Large files are read and numbered in parallel."""
    lines_df = spark.read.text(path, recursiveFileLookup=True).select(
        "_metadata.file_path",
        col("_metadata.file_block_start").alias("block_start"),
        monotonically_increasing_id().alias("place"),
        col("value").alias("line_text"),
        lit(1).alias("lines"),
    )
    sort_key = struct("block_start", "place")
    bucket = floor(col("block_start") / _SPLIT_BYTES)
    running_counts_df = with_running_aggregates(
        lines_df, ["file_path"], sort_key, bucket, ["lines"]
    )
    return running_counts_df.withColumn(
        "line_no", expr("ifnull(lines_before, 0) + 1")
    ).select(*TRIP_CSV_LINES_SCHEMA.names)


def is_accepted_file() -> Column:
    """Return a predicate for lines from yellow cab files. Other fleets use a different column order."""
    return col("file_path").contains("yellow")


def is_data_line() -> Column:
    """Return a predicate for non-empty, non-header lines from accepted files."""
    return is_accepted_file() & expr("line_no > 1 AND ifnull(line_text, '') != ''")


def get_rejected_files(lines_df: DataFrame) -> DataFrame:
    """Return the rejected files with their line counts."""
    return (
        lines_df.filter(~is_accepted_file())
        .groupBy("file_path")
        .agg(count("*").alias("line_count"))
    )


def with_trip_columns(lines_df: DataFrame) -> DataFrame:
    """Add the 19 typed trip columns, mapping CSV fields by position.

    Extra fields are ignored. Missing, empty and unparseable fields become null. Value ranges are not validated.
    """
    # Spark's CSV parser fails on lines with too many fields, so strip the extra fields before parsing.
    fields = from_csv(
        regexp_extract("line_text", _EXPECTED_FIELDS_PATTERN, 0),
        lit(_STRING_SCHEMA_DDL),
        {"escape": '"'},
    )
    return lines_df.withColumn("_fields", fields).select(
        *lines_df.columns, *_build_typed_columns()
    )


def parse_trip_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each data line into a typed row, keeping its `file_path` and `line_no`."""
    return with_trip_columns(lines_df.filter(is_data_line())).drop("line_text")


@cache
def _build_typed_columns() -> list[Column]:
    raw_fields = col("_fields")
    column_types = schema_to_dict(OPERATIONAL_TRIP_SCHEMA)
    typed_columns = {
        name: parse_text(raw_fields[name], data_type, zero_fraction=True)
        for name, data_type in column_types.items()
    }
    typed_columns["store_and_fwd_flag"] = substring(
        raw_fields["store_and_fwd_flag"], 1, 1
    )
    return [column.alias(name) for name, column in typed_columns.items()]
