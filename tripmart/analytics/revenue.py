"""Revenue and tip analytics: the dashboard cube, daily trends and revenue net of refunds."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_add,
    explode,
    expr,
    grouping,
    grouping_id,
    isnull,
    row_number,
    try_divide,
    unhex,
    when,
)

from tripmart.functions.times import hour_of_day, two_hour_range, utc_date
from tripmart.operators import trips
from tripmart.schemas import TRIP_COLUMNS, TRIP_TIME_COLUMNS
from tripmart.workspace import materialize

CUBE_DIMENSIONS = ("month", "vendor", "ratecode", "payment_type")

# A refund matches its original charge on these columns and has the negated total amount.
REFUND_JOIN_KEYS = ("vendorid", *TRIP_TIME_COLUMNS, "pulocationid", "dolocationid")


def revenue_cube(facts: DataFrame) -> DataFrame:
    """Aggregate trips, distinct keys, revenue and tips for all 16 grouping sets of `CUBE_DIMENSIONS`.

    `level` is the grouping id, with one bit set per rolled-up dimension. A distinct count inside a cube would shuffle
    every key 16 times. Since a key determines its month and vendor, it is enough to flag each key's first cell
    overall, per rate code and per payment type. These flags are additive, so the cube runs on a few hundred
    pre-aggregated rows per month.
    """
    partition_cols_by_flag = {
        "keys": [],
        "keys_per_rate": ["ratecode"],
        "keys_per_payment": ["payment_type"],
    }
    first_row_flags = {
        name: row_number().over(
            Window.partitionBy("key_bytes", *cols).orderBy("ratecode", "payment_type")
        )
        == 1
        for name, cols in partition_cols_by_flag.items()
    }
    sum_exprs = [F.sum(name).alias(name) for name in ("trips", "revenue", "tips")]
    subtotals = (
        facts.groupBy(*CUBE_DIMENSIONS, unhex("trip_key").alias("key_bytes"))
        .agg(
            count("*").alias("trips"),
            F.sum("total_amount").alias("revenue"),
            F.sum("tip_amount").alias("tips"),
        )
        .withColumns(first_row_flags)
        .groupBy(*CUBE_DIMENSIONS)
        .agg(
            *sum_exprs,
            count("*").alias("keys_per_cell"),
            *(count_if(name).alias(name) for name in partition_cols_by_flag)
        )
    )
    grouped_by_rate = grouping("ratecode") == 0
    grouped_by_payment = grouping("payment_type") == 0
    distinct_keys = (
        when(grouped_by_rate & grouped_by_payment, F.sum("keys_per_cell"))
        .when(grouped_by_rate, F.sum("keys_per_rate"))
        .when(grouped_by_payment, F.sum("keys_per_payment"))
        .otherwise(F.sum("keys"))
    )
    return (
        subtotals.cube(*CUBE_DIMENSIONS)
        .agg(
            *sum_exprs,
            grouping_id().cast("int").alias("level"),
            distinct_keys.alias("distinct_keys")
        )
        .select("level", *CUBE_DIMENSIONS, "trips", "distinct_keys", "revenue", "tips")
    )


def compute_daily_trend(facts: DataFrame) -> DataFrame:
    """Compute gap-filled revenue per UTC date with a 7-day moving average, month-to-date and week-over-week ratio."""
    daily_totals = materialize(
        facts.groupBy(utc_date("pickup_datetime").alias("day")).agg(
            count("*").alias("trips"), F.sum("total_amount").alias("revenue")
        )
    )
    date_spine = daily_totals.selectExpr(
        "min(day) AS first_day", "explode(sequence(min(day), max(day))) AS pickup_date"
    )
    # Explode each day to its own date and the next seven to avoid an unpartitioned window over all dates.
    rolling_totals = (
        daily_totals.withColumn("age", expr("explode(sequence(0, 7))"))
        .groupBy(date_add("day", "age").alias("pickup_date"))
        .agg(
            expr("sum(trips) FILTER (WHERE age = 0) AS trips"),
            expr("sum(revenue) FILTER (WHERE age = 0) AS revenue"),
            expr("sum(revenue) FILTER (WHERE age < 7) AS last_7_days"),
            expr("sum(revenue) FILTER (WHERE age = 7) AS week_before"),
        )
    )
    return date_spine.join(rolling_totals, "pickup_date", "left").selectExpr(
        "pickup_date",
        "ifnull(trips, 0) AS trips",
        "ifnull(revenue, 0) AS revenue",
        "ifnull(last_7_days, 0) / least(7, datediff(pickup_date, first_day) + 1) AS mean_7_days",
        "sum(ifnull(revenue, 0)) OVER (PARTITION BY trunc(pickup_date, 'month') ORDER BY pickup_date) AS month_to_date",
        "try_divide(ifnull(revenue, 0), week_before) AS week_ratio",
    )


def aggregate_tips_by_slot(facts: DataFrame) -> DataFrame:
    """Aggregate tipped trip counts, total tips and the tip-to-fare ratio by two-hour slot and payment type."""
    return facts.groupBy(
        two_hour_range(hour_of_day("pickup_datetime")).alias("time_range"),
        "payment_type",
    ).agg(
        count("*").alias("trips"),
        expr("count_if(tip_amount > 0) AS tipped_trips"),
        F.sum("tip_amount").alias("tips"),
        try_divide(F.sum("tip_amount"), F.sum("fare_amount")).alias("tip_rate"),
    )


def compute_net_revenue(raw_trips: DataFrame) -> DataFrame:
    """Compute monthly revenue before and after refunds.

    Cleaning drops refunds because of their negative amounts but keeps the original charges. Here, each distinct refund
    cancels one matching charge, regardless of source file. Charges and refunds are counted in the same aggregation,
    with a single scan and no join.
    """
    is_fact = trips.passes(*trips.VALIDATED_COLUMNS)
    is_refund = col("total_amount") < 0
    transactions = (
        raw_trips.withColumn(
            "is_fact", explode(array(when(is_fact, True), when(is_refund, False)))
        )
        .filter("is_fact IS NOT NULL")
        .selectExpr("if(is_fact, file_month, NULL) AS fact_month", *TRIP_COLUMNS)
        .distinct()
    )
    charge_amount = expr(
        "CAST(if(fact_month IS NULL, -total_amount, total_amount) AS FLOAT) AS amount"
    )
    return (
        transactions.groupBy(*REFUND_JOIN_KEYS, charge_amount)
        .agg(
            F.max("fact_month").alias("month"),
            count("fact_month").alias("charges"),
            count_if(isnull("fact_month")).alias("refunds"),
        )
        .filter("charges > 0")
        .groupBy("month")
        .agg(
            F.sum("charges").alias("trips"),
            expr("sum(charges * CAST(amount AS DOUBLE)) AS gross_revenue"),
            expr("sum(least(charges, refunds)) AS cancelled_trips"),
            expr(
                "sum(if(charges > refunds, (charges - refunds) * CAST(amount AS DOUBLE), 0)) AS net_revenue"
            ),
        )
    )
