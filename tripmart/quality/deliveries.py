"""Data quality checks for raw trips: profiles of the monthly files and the rows rejected during cleaning."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count_if, expr, get, isnull, lit, when

from tripmart.functions.times import utc_month
from tripmart.operators import trips
from tripmart.operators.joins import broadcast_if_small
from tripmart.schemas import TRIP_COLUMNS, TRIP_TIME_COLUMNS

NUMERIC_COLUMNS = [
    name
    for name in TRIP_COLUMNS
    if name not in (*TRIP_TIME_COLUMNS, "store_and_fwd_flag")
]


def deduplicate_with_counts(raw: DataFrame) -> DataFrame:
    """Deduplicate the raw rows, adding each row's occurrence count as `copies`."""
    return raw.groupBy("file_month", *TRIP_COLUMNS).agg(F.count("*").alias("copies"))


def trip_stage_counts(raw: DataFrame) -> DataFrame:
    """Count the rows left after each cleaning stage per month, in a single pass. The null check drops no trips."""
    is_valid = trips.passes(*trips.VALIDATED_COLUMNS)
    stage_counts = {
        "input": F.sum("copies"),
        "deduplicated": F.count("*"),
        "null_checked": F.count("*"),
        "in_range": count_if(is_valid),
        "output": count_if(is_valid),
    }
    return (
        deduplicate_with_counts(raw)
        .groupBy(col("file_month").alias("month"))
        .agg(*(count.alias(stage) for stage, count in stage_counts.items()))
        .unpivot("month", list(stage_counts), "stage", "row_count")
    )


def find_rejected_trips(raw: DataFrame) -> DataFrame:
    """Return the distinct invalid rows, with their count in `copies` and all failing columns in `reasons`."""
    reasons = concat_ws(
        ",",
        *(when(trips.fails_validation(name), name) for name in trips.VALIDATED_COLUMNS),
    )
    return deduplicate_with_counts(
        raw.filter(trips.fails_validation(*trips.VALIDATED_COLUMNS))
    ).withColumn("reasons", reasons)


def reject_rates(raw: DataFrame) -> DataFrame:
    """Count the rows failing each rule group, per monthly file and vendor code. Supports batch and streaming input."""
    return (
        raw.groupBy("file_month", "vendorid")
        .agg(
            F.count("*").alias("row_count"),
            count_if(trips.fails_validation(*trips.CODE_COLUMNS)).alias("bad_code"),
            count_if(trips.fails_validation(*TRIP_TIME_COLUMNS)).alias("bad_time"),
            count_if(trips.fails_validation(*trips.QUANTITY_COLUMNS)).alias(
                "bad_measure"
            ),
            count_if(trips.fails_validation(*trips.VALIDATED_COLUMNS)).alias(
                "rejected"
            ),
        )
        .withColumn("reject_rate", expr("rejected / row_count"))
    )


def count_code_combinations(raw: DataFrame) -> DataFrame:
    """Count the raw rows for each combination of vendor, rate and payment code, and add the code labels."""
    counts = raw.groupBy("vendorid", "ratecodeid", "payment_type").agg(
        F.count("*").alias("raw_rows")
    )
    decoded = trips.decode_codes(counts.withColumn("payment_code", col("payment_type")))
    return decoded.select(
        "vendorid",
        "ratecodeid",
        "payment_code",
        "vendor",
        "ratecode",
        "payment_type",
        "raw_rows",
    )


def profile_columns(raw: DataFrame) -> DataFrame:
    """Profile each numeric column per month: missing, zero, negative and distinct counts, plus min and max.

    Values are pre-aggregated, so each task shuffles only its distinct values rather than sixteen per row.
    """
    cast_exprs = ", ".join(
        f"nanvl(CAST({name} AS DOUBLE), NULL)" for name in NUMERIC_COLUMNS
    )
    value_counts = (
        raw.selectExpr(
            "file_month AS month",
            f"posexplode(array({cast_exprs})) AS (column_no, value)",
        )
        .groupBy("month", "column_no", "value")
        .agg(F.count("*").alias("copies"))
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("copies")).otherwise(0))

    value = col("value")
    return value_counts.groupBy(
        "month", get(lit(NUMERIC_COLUMNS), "column_no").alias("column_name")
    ).agg(
        F.sum("copies").alias("row_count"),
        count_rows_where(value.isNull()).alias("missing_count"),
        count_rows_where(value == 0).alias("zero_count"),
        count_rows_where(value < 0).alias("negative_count"),
        F.count(value).alias("distinct_count"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
    )


def count_out_of_month_trips(raw: DataFrame) -> DataFrame:
    """Count the trips rejected only for a timestamp outside their file's month, per file and pickup month.

    `loaded_keys` counts keys that also have a valid row in any file; `lost_keys` counts keys absent from all facts.
    """
    otherwise_valid = raw.filter(
        trips.passes(*trips.CODE_COLUMNS, *trips.QUANTITY_COLUMNS)
    ).dropna(subset=TRIP_TIME_COLUMNS)
    out_of_month = trips.dedup_rows(
        otherwise_valid.filter(trips.fails_validation(*TRIP_TIME_COLUMNS))
    )
    rejected_keys = broadcast_if_small(
        trips.to_facts(trips.cast_trip_columns(out_of_month))
        .groupBy(col("month").alias("file_month"), "pickup_datetime", "trip_key")
        .agg(F.count("*").alias("copies"))
    )
    # Equal keys imply equal pickup times, so semi-join on pickup time first and hash only the few matching trips.
    candidates = trips.filter_valid_trips(raw).join(
        rejected_keys, expr("tpep_pickup_datetime = pickup_datetime"), "left_semi"
    )
    loaded_keys = (
        trips.to_facts(candidates)
        .select("trip_key", lit(True).alias("is_loaded"))
        .distinct()
    )
    return (
        rejected_keys.join(loaded_keys, "trip_key", "left")
        .groupBy("file_month", utc_month("pickup_datetime").alias("pickup_month"))
        .agg(
            F.sum("copies").alias("stray_rows"),
            F.count("*").alias("stray_keys"),
            F.count("is_loaded").alias("loaded_keys"),
            count_if(isnull("is_loaded")).alias("lost_keys"),
        )
    )
