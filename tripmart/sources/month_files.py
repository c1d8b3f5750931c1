"""Readers for a landing directory of published monthly trip files, named `yellow_tripdata_YYYY-MM.parquet`."""

import re
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, regexp_extract, substring
from pyspark.sql.types import StructType

from tripmart import files
from tripmart.functions.parsing import convert_columns
from tripmart.months import parse_month
from tripmart.operators.merging import union_all
from tripmart.schemas import TRIP_COLUMNS, TRIP_FILE_SCHEMA
from tripmart.sources.inputs import read_with_inferred_schema

_PREFIX = "yellow_tripdata_"
_FILE_NAME_PATTERN = rf"{_PREFIX}(\d{{4}}-\d\d)\.parquet"


def source_name(month: Column) -> Column:
    """Return the file name for a month, without the extension."""
    return concat(lit(_PREFIX), substring(month.cast("string"), 1, 7))


def month_file_path(landing_dir: str, month: date) -> str:
    """Return the file path for a month."""
    return f"{landing_dir}/{_PREFIX}{month:%Y-%m}.parquet"


def list_landed_months(spark: SparkSession, landing_dir: str) -> list[date]:
    """List the months that have a file in the landing directory, in ascending order."""
    matches = (
        re.fullmatch(_FILE_NAME_PATTERN, name)
        for name in files.list_child_names(spark, landing_dir)
    )
    return [parse_month(f"{match[1]}-01") for match in matches if match]


def read_month_files(
    spark: SparkSession, landing_dir: str, months: Sequence[date]
) -> DataFrame:
    """Read raw trips for the selected months. `file_month` is derived from the file name, never from trip timestamps.

    The publisher has changed column types over the years, so files are grouped by schema and each group is cast to
    the current types. A missing file or column raises an error.
    """
    paths_by_schema: dict[str, list[str]] = {}
    for month in months:
        path = month_file_path(landing_dir, month)
        paths_by_schema.setdefault(
            read_with_inferred_schema(spark, path, TRIP_COLUMNS).schema.toDDL(), []
        ).append(path)
    if not paths_by_schema:
        raise ValueError(f"{landing_dir} holds no trip file")
    return union_all(
        _read_schema_group(spark, StructType.fromDDL(ddl), paths)
        for ddl, paths in paths_by_schema.items()
    )


def _read_schema_group(
    spark: SparkSession, schema: StructType, paths: list[str]
) -> DataFrame:
    month = (
        regexp_extract(col("_metadata.file_path"), f".*{_FILE_NAME_PATTERN}", 1)
        .cast("date")
        .alias("file_month")
    )
    return (
        spark.read.schema(schema)
        .parquet(*paths)
        .select(month, *convert_columns(schema, TRIP_FILE_SCHEMA))
    )
