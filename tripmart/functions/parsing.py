"""Lenient parsing and casting: invalid values become null, regardless of ANSI mode."""

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, lit, regexp_extract
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    FractionalType,
    IntegralType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tripmart.functions.times import from_utc_wall_clock

# Spark's built-in casts are too permissive: they accept `7d` as a number and a bare year as a timestamp.
_INTEGER_PATTERN = r"\A\s*([+-]?\d+)\s*\z"
_INTEGER_WITH_ZERO_FRACTION_PATTERN = r"\A\s*([+-]?\d+)(?:\.0+)?\s*\z"
_NUMBER_PATTERN = r"\A\s*([+-]?(?:(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?|(?i:inf|infinity))|(?i:nan))\s*\z"
_TIMESTAMP_PATTERN = r"\A\s*(\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(?:\.\d+)?)\s*\z"


def parse_text(
    text: Column, data_type: DataType, *, zero_fraction: bool = False
) -> Column:
    """Parse a string column as `data_type`, ignoring leading and trailing whitespace.

    Timestamps must be `yyyy-MM-dd HH:mm:ss` in UTC; fractional seconds and a `T` separator are also accepted. If
    `zero_fraction` is set, integers may also be written like `1.0`.
    """
    if isinstance(data_type, TimestampType):
        return concat(regexp_extract(text, _TIMESTAMP_PATTERN, 1), lit("Z")).try_cast(
            data_type
        )
    if isinstance(data_type, IntegralType):
        return regexp_extract(
            text,
            _INTEGER_WITH_ZERO_FRACTION_PATTERN if zero_fraction else _INTEGER_PATTERN,
            1,
        ).try_cast(data_type)
    if isinstance(data_type, FractionalType):
        return regexp_extract(text, _NUMBER_PATTERN, 1).try_cast(data_type)
    return text.try_cast(data_type)


def convert(value: Column, source_type: DataType, target_type: DataType) -> Column:
    """Cast a column to `target_type`. Numeric casts to integers truncate, and naive timestamps are treated as UTC."""
    if source_type == target_type:
        return value
    if isinstance(source_type, StringType):
        return parse_text(value, target_type)
    if isinstance(source_type, TimestampNTZType) and isinstance(
        target_type, TimestampType
    ):
        return from_utc_wall_clock(value)
    if isinstance(source_type, NumericType) and isinstance(
        target_type, (FloatType, DoubleType)
    ):
        return value.cast(target_type.simpleString())
    return value.try_cast(target_type.simpleString())


def convert_columns(
    source_schema: StructType, target_schema: StructType
) -> list[Column]:
    """Return expressions that cast `source_schema` columns to `target_schema`, matching names case-insensitively."""
    source_types = {field.name.lower(): field.dataType for field in source_schema}
    return [
        convert(
            col(field.name), source_types[field.name.lower()], field.dataType
        ).alias(field.name)
        for field in target_schema
    ]
