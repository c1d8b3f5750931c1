"""Read and validate zone lookup CSV files, stored as one `csv_text` value per row.

Spark's CSV reader silently repairs malformed quoting and validates records individually. A lookup file must be accepted
or rejected as a whole, so it is instead matched against the RFC 4180 grammar, within its own row and without a shuffle.
"""

from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    exists,
    explode,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    substring,
    transform,
    when,
)

from tripmart.schemas import ZONE_LOOKUP_SCHEMA

HEADER = ["LocationID", "Borough", "Zone", "service_zone"]

# Possessive quantifiers keep matching linear-time and avoid stack overflows, regardless of file size.
_FIELD_PATTERN = r'(?:"[^"]*+")++|[^",\n]*+'
_RECORD_PATTERN = r'(?:"[^"]*+"|[^"\r\n]++|\r(?!\n))++'
_VALID_QUOTING_PATTERN = (
    rf"\A(?:(?:{_FIELD_PATTERN})(?:,|\r?\n))*+(?:{_FIELD_PATTERN})\z"
)
_FIELD_AND_COMMA_PATTERN = rf"\G({_FIELD_PATTERN}),"


def scan_zone_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the `.csv` files under `path` as `(file_path, csv_text)` rows, decoding UTF-8 and stripping any BOM."""
    files_df = spark.read.load(
        path, "binaryFile", pathGlobFilter="*.csv", recursiveFileLookup=True
    )
    csv_text = regexp_replace(col("content").cast("string"), r"\A\uFEFF", "")
    return files_df.select(col("path").alias("file_path"), csv_text.alias("csv_text"))


def parse_zone_csv(files_df: DataFrame) -> DataFrame:
    """Replace `csv_text` with parsed `records` (including the header) and a rejection `reason` (null if valid)."""
    return (
        files_df.withColumn("records", _parse_records())
        .withColumn("reason", _rejection_reason())
        .drop("csv_text")
    )


def get_zone_rows(parsed_df: DataFrame) -> DataFrame:
    """Return one typed lookup row per data record in the accepted files, keeping the file's identifier columns."""
    id_columns = parsed_df.drop("records", "reason").columns
    data_records = when(isnull("reason"), F.slice("records", 2, size("records")))
    typed_columns = (
        get("record", index).try_cast(field.dataType).alias(field.name)
        for index, field in enumerate(ZONE_LOOKUP_SCHEMA)
    )
    return parsed_df.select(*id_columns, explode(data_records).alias("record")).select(
        *id_columns, *typed_columns
    )


def get_rejected_files(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected files, each with its `reason`."""
    return parsed_df.filter(isnotnull("reason")).drop("records")


@cache
def _parse_records() -> Column:
    def unquote(field: Column) -> Column:
        unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
        return (
            when(field.isin("", '""'), None)
            .when(field.startswith('"'), unescaped)
            .otherwise(field)
        )

    def parse_fields(record: Column) -> Column:
        return transform(
            regexp_extract_all(
                concat(record, lit(",")), lit(_FIELD_AND_COMMA_PATTERN), 1
            ),
            unquote,
        )

    return transform(
        regexp_extract_all("csv_text", lit(_RECORD_PATTERN), 0), parse_fields
    )


@cache
def _rejection_reason() -> Column:
    def has_invalid_id(record: Column) -> Column:
        raw_id = get(record, 0)
        return raw_id.isNotNull() & ~(
            raw_id.rlike(r"\A\+?[0-9]+\z") & raw_id.try_cast("int").isNotNull()
        )

    csv_text = col("csv_text")
    records = col("records")
    return (
        when(csv_text.isNull(), "no content")
        .when(~csv_text.rlike(_VALID_QUOTING_PATTERN), "broken quoting")
        .when(~get(records, 0).eqNullSafe(lit(HEADER)), "unexpected header")
        .when(
            exists(records, lambda record: size(record) != len(HEADER)),
            "wrong number of fields",
        )
        .when(
            exists(F.slice(records, 2, size(records)), has_invalid_id),
            "malformed location id",
        )
    )
