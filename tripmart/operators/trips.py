"""Trip cleaning: transform raw rows from monthly files into fact rows.

Raw rows contain the 19 trip columns plus `file_month`, the month of their source file. `clean_trips` chains all
steps. Catalyst pushes the filters down to the scan, so only valid rows reach the single shuffle.
"""

from collections.abc import Callable, Sequence
from functools import cache, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import add_months, col, expr

from tripmart.functions import trips as codes
from tripmart.functions.parsing import convert
from tripmart.functions.times import utc_midnight
from tripmart.schemas import (
    FACT_COLUMNS,
    MEASURE_COLUMNS,
    NARROW_TRIP_SCHEMA,
    TRIP_COLUMNS,
    TRIP_TIME_COLUMNS,
)

# Issue number of a month's original file; reissues increment from here.
FIRST_ISSUE = 1

CODE_COLUMNS = ("vendorid", "ratecodeid")
QUANTITY_COLUMNS = ("passenger_count", *MEASURE_COLUMNS)
VALIDATED_COLUMNS = tuple(
    name
    for name in TRIP_COLUMNS
    if name in CODE_COLUMNS + TRIP_TIME_COLUMNS + QUANTITY_COLUMNS
)

# Maps source column names to fact table column names.
FACT_COLUMN_RENAMES = {
    "file_month": "month",
    "tpep_pickup_datetime": "pickup_datetime",
    "tpep_dropoff_datetime": "dropoff_datetime",
    "pulocationid": "pickup_location_id",
    "dolocationid": "dropoff_location_id",
}


@cache
def _validation_rules() -> dict[str, Column]:
    month_start = utc_midnight("file_month")
    month_end = utc_midnight(add_months("file_month", 1))
    return {
        "vendorid": codes.is_known_code(col("vendorid"), codes.VENDORS),
        "ratecodeid": codes.is_known_code(col("ratecodeid"), codes.RATES),
        **{
            name: (col(name) >= month_start) & (col(name) < month_end)
            for name in TRIP_TIME_COLUMNS
        },
        "passenger_count": col("passenger_count") >= 0,
        **{name: expr(f"CAST({name} AS FLOAT) >= 0F") for name in MEASURE_COLUMNS},
    }


@cache
def passes(*columns: str) -> Column:
    """Return a predicate that is true when all given raw columns are valid. Null is never valid; NaN is valid."""
    return reduce(and_, (_validation_rules()[name] for name in columns))


def fails_validation(*columns: str) -> Column:
    """Return a predicate that is true when any given raw column is invalid. Never evaluates to null."""
    return ~passes(*columns).eqNullSafe(True)


def dedup_rows(raw_df: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Deduplicate on `file_month`, the `carry` columns and all trip columns. Raises if a column is missing."""
    return raw_df.selectExpr("file_month", *carry, *TRIP_COLUMNS).distinct()


def cast_trip_columns(raw_df: DataFrame) -> DataFrame:
    """Cast the trip columns from any source type to the fact table types. Unparseable values become null."""
    source_types = {field.name.lower(): field.dataType for field in raw_df.schema}
    return raw_df.withColumns(
        {
            field.name: convert(
                col(field.name), source_types[field.name], field.dataType
            )
            for field in NARROW_TRIP_SCHEMA
            if source_types.get(field.name, field.dataType) != field.dataType
        }
    )


def filter_code_ranges(trips_df: DataFrame) -> DataFrame:
    """Keep trips with known vendor and rate codes."""
    return trips_df.filter(passes(*CODE_COLUMNS))


def filter_month_window(trips_df: DataFrame) -> DataFrame:
    """Keep trips whose pickup and dropoff times both fall within `file_month`."""
    return trips_df.filter(passes(*TRIP_TIME_COLUMNS))


def filter_non_negative(trips_df: DataFrame) -> DataFrame:
    """Keep trips whose passenger count, distance and amounts are all non-null and non-negative."""
    return trips_df.filter(passes(*QUANTITY_COLUMNS))


def default_payment_type(trips_df: DataFrame) -> DataFrame:
    """Default invalid payment codes to the `Unknown` code, since a bad payment code does not invalidate a trip."""
    return trips_df.withColumn(
        "payment_type", codes.normalize_payment_code(col("payment_type"))
    )


@cache
def _label_columns() -> dict[str, Column]:
    return {
        "vendor": codes.code_to_label(col("vendorid"), codes.VENDORS),
        "ratecode": codes.code_to_label(col("ratecodeid"), codes.RATES),
        "payment_type": codes.code_to_label(col("payment_type"), codes.PAYMENTS),
    }


def decode_codes(trips_df: DataFrame) -> DataFrame:
    """Add the `vendor` and `ratecode` labels, and replace `payment_type` with its label."""
    return default_payment_type(trips_df).withColumns(_label_columns())


def rename_columns(trips_df: DataFrame) -> DataFrame:
    """Rename the month, timestamp and location ID columns to match the fact table."""
    return trips_df.withColumnsRenamed(FACT_COLUMN_RENAMES)


@cache
def _derived_columns() -> dict[str, Column]:
    return {
        "trip_duration": codes.trip_duration("pickup_datetime", "dropoff_datetime"),
        "trip_key": codes.trip_key(),
    }


def to_facts(trips_df: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Convert `cast_trip_columns` output to the 20 fact columns plus `month` and `carry`. No rows are dropped."""
    renamed_df = rename_columns(decode_codes(trips_df))
    return renamed_df.withColumns(_derived_columns()).selectExpr(
        *FACT_COLUMNS, "month", *carry
    )


def filter_valid_trips(raw_df: DataFrame) -> DataFrame:
    """Apply `cast_trip_columns` and keep the rows that pass every validation rule. Does not deduplicate."""
    return cast_trip_columns(raw_df).filter(passes(*VALIDATED_COLUMNS))


def clean_trips(
    raw_df: DataFrame,
    carry: Sequence[str] = (),
    arrange: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Clean raw trips from any number of monthly files into unordered fact rows.

    `carry` lists passthrough columns that identify a delivery, such as an issue number; each delivery is cleaned
    independently. Deduplication runs on the raw values, so rows that differ only in the dropped flag or below float
    precision produce identical facts. `arrange` can repartition the trips for writing. It runs after the columns are
    renamed but before the key and labels are added, as those would double the shuffle size.
    """
    return to_facts(
        arrange(rename_columns(filter_valid_trips(dedup_rows(raw_df, carry)))), carry
    )
