"""Data quality checks for the fact table: key collisions, constraint violations, fare totals and distribution drift."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    concat_ws,
    count,
    expr,
    get,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from tripmart.functions.numbers import magnitude_band
from tripmart.functions.times import MICROS_PER_SECOND
from tripmart.months import collect_distinct_months
from tripmart.operators.ordering import with_running_aggregates
from tripmart.schemas import AMOUNT_COLUMNS, DATE, FACT_COLUMNS, make_schema
from tripmart.workspace import create_small_dataframe, materialize

AMOUNT_TOLERANCE = 0.005
DRIFT_MEASURES = ["trip_distance", "trip_duration", "total_amount"]

# Each condition matches rows that non-null, one-byte or second-precision warehouse columns cannot store losslessly.
WAREHOUSE_CONSTRAINTS = {
    "null_pickup_location": "pickup_location_id IS NULL",
    "null_dropoff_location": "dropoff_location_id IS NULL",
    "null_payment_type": "payment_type IS NULL",
    "passengers_over_255": "passenger_count > 255",
    "fractional_seconds": (
        f"unix_micros(pickup_datetime) % {MICROS_PER_SECOND} != 0 OR unix_micros(dropoff_datetime) % {MICROS_PER_SECOND} != 0"
    ),
}


def find_key_collisions(facts: DataFrame) -> DataFrame:
    """Find keys shared by multiple facts, with the number of distinct rows and the columns that differ."""

    def has_multiple_values(name: str) -> Column:
        return (F.min(name) != F.max(name)) | count(name).between(1, count("*") - 1)

    differing_columns = (
        when(has_multiple_values(name), name)
        for name in sorted(set(FACT_COLUMNS) - {"trip_key"})
    )
    return (
        facts.groupBy(*FACT_COLUMNS)
        .agg(count("*").alias("copies"))
        .groupBy("trip_key")
        .agg(
            F.sum("copies").alias("fact_rows"),
            count("*").alias("versions"),
            concat_ws(",", *differing_columns).alias("differing_columns"),
        )
        .filter("fact_rows > 1")
    )


def count_constraint_violations(facts: DataFrame) -> DataFrame:
    """Count violations of each `WAREHOUSE_CONSTRAINTS` rule per month, with the smallest failing key as an example."""
    violation_flags = {
        rule: expr(condition) for rule, condition in WAREHOUSE_CONSTRAINTS.items()
    }
    # Null out the keys of valid facts so they aggregate to one row per month before any string comparison.
    bad_key = when(greatest(*violation_flags.values()), col("trip_key")).alias(
        "bad_key"
    )
    counts = (
        facts.withColumns(violation_flags)
        .groupBy("month", bad_key, *violation_flags)
        .agg(count("*").alias("copies"))
    )
    rule_results = (
        struct(
            lit(rule).alias("rule"),
            F.sum(when(col(rule), col("copies")).otherwise(0)).alias("bad_rows"),
            F.sum("copies").alias("checked_rows"),
            F.min(when(col(rule), col("bad_key"))).alias("example_key"),
        )
        for rule in WAREHOUSE_CONSTRAINTS
    )
    return (
        counts.groupBy("month")
        .agg(array(*rule_results).alias("findings"))
        .select("month", inline("findings"))
    )


def count_total_mismatches(facts: DataFrame) -> DataFrame:
    """Count trips per month and vendor by how their total reconciles with the itemized charges.

    A total either matches the charges, omits the congestion surcharge, or differs in some other way.
    """
    difference = col("total_amount") - sum(
        col(name).cast("double") for name in AMOUNT_COLUMNS if name != "total_amount"
    )
    status = (
        when(F.abs(difference) < AMOUNT_TOLERANCE, "balanced")
        .when(
            F.abs(difference + col("congestion_surcharge")) < AMOUNT_TOLERANCE,
            "congestion_left_out",
        )
        .otherwise("other")
    )
    return (
        facts.groupBy("month", "vendor", status.alias("verdict"))
        .agg(count("*").alias("trips"), F.sum("total_amount").alias("revenue"))
        .withColumn(
            "share",
            col("trips") / F.sum("trips").over(Window.partitionBy("month", "vendor")),
        )
    )


def distribution_drift(facts: DataFrame) -> DataFrame:
    """Compute the exact month-over-month Kolmogorov-Smirnov distance for each of `DRIFT_MEASURES`.

    Months without facts are skipped and NaN values are ignored. Both empirical CDFs are computed as running totals
    over the distinct values, which avoids sorting a month's trips in a single task.
    """
    cast_exprs = ", ".join(
        f"nanvl(CAST({name} AS DOUBLE), NULL)" for name in DRIFT_MEASURES
    )
    value_counts = materialize(
        facts.selectExpr(
            "month AS counted_month",
            f"posexplode(array({cast_exprs})) AS (measure_no, value)",
        )
        .groupBy("counted_month", "measure_no", "value")
        .agg(count("value").alias("copies"))
    )
    # The comparison table has two rows per calendar month, so it is always small enough to broadcast.
    month_pairs = pairwise(collect_distinct_months(value_counts, "counted_month"))
    comparison_rows = [
        (counted, month, previous)
        for previous, month in month_pairs
        for counted in (previous, month)
    ]
    comparison_schema = make_schema(counted_month=DATE, month=DATE, previous_month=DATE)
    comparisons = create_small_dataframe(
        facts.sparkSession, comparison_rows, comparison_schema
    )

    group_keys = ["month", "measure_no", "previous_month"]
    paired_counts = (
        value_counts.join(broadcast(comparisons), "counted_month")
        .groupBy(*group_keys, "value")
        .agg(
            expr("sum(if(counted_month = month, copies, 0)) AS newer"),
            expr("sum(if(counted_month = month, 0, copies)) AS older"),
        )
    )
    current_cdf, previous_cdf = (
        expr(f"try_divide(ifnull({side}_before, 0) + {side}, {side}_overall)")
        for side in ("newer", "older")
    )
    return (
        with_running_aggregates(
            paired_counts,
            group_keys,
            "value",
            magnitude_band("value"),
            ["newer", "older"],
        )
        .groupBy(
            "month",
            get(lit(DRIFT_MEASURES), "measure_no").alias("measure"),
            "previous_month",
        )
        .agg(
            F.sum("newer").alias("value_count"),
            F.max(F.abs(current_cdf - previous_cdf)).alias("drift"),
        )
    )
