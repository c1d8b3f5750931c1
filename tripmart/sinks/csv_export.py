"""Lossless CSV export, partitioned by source file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_extract, replace, url_decode
from pyspark.sql.types import StructType

from tripmart import files

# RFC 4180 quoting, and UTC timestamps with microsecond precision.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# Keep files small: multiline CSV is not splittable, so each file is read by a single task.
_ROWS_PER_FILE = 1_000_000


def write_csv(df: DataFrame, csv_dir: str) -> None:
    """Write rows to `csv_dir/source=<name>/`, partitioned by `source`, replacing the entire previous export.

    Every file has a header, and nulls are written as empty fields. A source that no longer has rows keeps its
    partition, with a header-only file. A failed export leaves the previous one intact.
    """
    spark = df.sparkSession
    partition_dirs = [
        f"{csv_dir}/{name}"
        for name in files.list_child_names(spark, csv_dir)
        if name.startswith("source=")
    ]
    old_files = {
        partition_dir: files.find_any_file(spark, partition_dir)
        for partition_dir in partition_dirs
    }
    writer = df.write.options(
        **_CSV_OPTIONS,
        maxRecordsPerFile=_ROWS_PER_FILE,
        partitionOverwriteMode="dynamic",
    )
    writer.partitionBy("source").csv(csv_dir, mode="overwrite")
    for partition_dir, old_file in old_files.items():
        if old_file and files.exists(spark, old_file):
            df.drop("source").limit(0).write.options(**_CSV_OPTIONS).csv(
                partition_dir, mode="overwrite"
            )


def read_csv(spark: SparkSession, csv_dir: str, schema: StructType) -> DataFrame:
    """Read a CSV export. All values round-trip unchanged, except that empty strings become null."""
    return (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS, multiLine=True)
        .csv(csv_dir)
        .select(*schema.names)
    )


def export_csv(spark: SparkSession, parquet_dir: str, csv_dir: str) -> DataFrame:
    """Export every `<name>.parquet` in a directory to CSV and read the result back. Inputs must share one schema."""
    paths = [
        f"{parquet_dir}/{name}"
        for name in files.list_child_names(spark, parquet_dir)
        if name.endswith(".parquet")
    ]
    # A source is either a single file or a directory of part files.
    encoded_name = regexp_extract(
        col("_metadata.file_path"), r"([^/]+)\.parquet(/part-[^/]*)?\z", 1
    )
    source_name = url_decode(replace(encoded_name, lit("+"), lit("%2B")))
    df = spark.read.parquet(*paths).select(source_name.alias("source"), "*")
    write_csv(df, csv_dir)
    return read_csv(spark, csv_dir, df.schema)
