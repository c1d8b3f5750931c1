"""Readers for the input directory, which holds one Parquet file or directory per table, named `<table>.parquet`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tripmart import schemas

INPUT_SCHEMAS = {
    "raw_trips": schemas.RAW_TRIPS_SCHEMA,
    "reissued_trips": schemas.REISSUED_TRIPS_SCHEMA,
    "source_trips": schemas.SOURCE_TRIPS_SCHEMA,
    "trip_feed": schemas.TRIP_FEED_SCHEMA,
    "trip_csv_lines": schemas.TRIP_CSV_LINES_SCHEMA,
    "zone_lookup": schemas.ZONE_LOOKUP_SCHEMA,
    "zone_shapes": schemas.ZONE_SHAPES_SCHEMA,
    "zone_csv_files": schemas.ZONE_CSV_FILES_SCHEMA,
    "zone_archives": schemas.ZONE_ARCHIVES_SCHEMA,
}


def read_with_inferred_schema(
    spark: SparkSession, path: str, required_columns: Sequence[str]
) -> DataFrame:
    """Read Parquet with an inferred schema. Raise `ValueError` if a required column is missing."""
    df = spark.read.parquet(path)
    actual_columns = {name.lower() for name in df.columns}
    if missing_columns := [
        name for name in required_columns if name not in actual_columns
    ]:
        raise ValueError(f"{path} lacks the columns {', '.join(missing_columns)}")
    return df


def read_with_schema(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read Parquet with an explicit schema, treating timezone-naive timestamps as UTC.

    Columns are validated first because Spark would fill a missing column with nulls, and cleaning would then silently
    drop every trip.
    """
    read_with_inferred_schema(spark, path, schema.names)
    return spark.read.schema(schema).parquet(path)


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from the input directory with its declared schema."""
    return read_with_schema(
        spark, f"{data_dir}/{table_name}.parquet", INPUT_SCHEMAS[table_name]
    )


def read_legacy_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the legacy monthly files. Only column names are validated, as the types differ from the current schema."""
    return read_with_inferred_schema(
        spark, f"{data_dir}/early_trips.parquet", schemas.RAW_TRIPS_SCHEMA.names
    )
