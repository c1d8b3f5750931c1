"""Pickup demand time series.

Trips are pre-aggregated by zone and period, so window sizes depend on the date range rather than on trip volume.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    isnotnull,
    lag,
    lit,
    pmod,
    rank,
    row_number,
    try_divide,
    when,
)

from tripmart.functions.times import (
    HOURS_PER_WEEK,
    epoch_hour,
    hour_start,
    hours_of_month,
    utc_midnight,
)
from tripmart.months import collect_distinct_months
from tripmart.workspace import materialize, repartition_for_fanout

ZONE = "pickup_location_id"


def count_hourly_trips(facts_df: DataFrame) -> DataFrame:
    """Count trips by month, pickup zone and epoch hour (`hour_no`). Hours with no trips are omitted."""
    return facts_df.groupBy(
        "month", ZONE, epoch_hour("pickup_datetime").alias("hour_no")
    ).agg(count("*").alias("trips"))


def build_zone_hour_grid(zones_df: DataFrame, months: Sequence[date]) -> DataFrame:
    """Expand each row of `zones_df` to one row per epoch hour (`hour_no`) in the given months."""
    months_array = lit([month.isoformat() for month in months]).cast("array<date>")
    zone_months_df = zones_df.withColumn("_month", explode(months_array))
    return (
        repartition_for_fanout(zone_months_df, ZONE, "_month")
        .withColumn("hour_no", explode(hours_of_month("_month")))
        .drop("_month")
    )


def compute_hourly_demand(facts_df: DataFrame) -> DataFrame:
    """Return zero-filled hourly pickup counts per zone for every month with data, plus three lag features.

    The lags use time-based range frames rather than row offsets, so they do not carry across a month with no data.
    """
    counts_df = materialize(count_hourly_trips(facts_df))
    observed_df = counts_df.filter(isnotnull(ZONE)).drop("month")
    grid_df = build_zone_hour_grid(
        observed_df.select(ZONE).distinct(), collect_distinct_months(counts_df)
    )
    series_df = grid_df.join(observed_df, [ZONE, "hour_no"], "left").fillna(0, "trips")
    zone_window = Window.partitionBy(ZONE).orderBy("hour_no")
    return series_df.select(
        ZONE,
        hour_start(col("hour_no")).alias("hour_start"),
        "trips",
        F.sum("trips")
        .over(zone_window.rangeBetween(-24, -24))
        .alias("trips_day_before"),
        F.sum("trips")
        .over(zone_window.rangeBetween(-HOURS_PER_WEEK, -HOURS_PER_WEEK))
        .alias("trips_week_before"),
        coalesce(F.sum("trips").over(zone_window.rangeBetween(-24, -1)), lit(0)).alias(
            "trips_last_24_hours"
        ),
    )


def find_demand_spikes(
    facts_df: DataFrame, top_n: int = 20, baseline_weeks: int = 4
) -> DataFrame:
    """Return each month's `top_n` zone-hours by `lift`, defined as trips / (baseline + 1).

    The baseline is the zone's mean trip count for the same hour of the week over the previous `baseline_weeks`
    weeks. Hours too early to have a full baseline window are excluded.
    """
    counts_df = materialize(count_hourly_trips(facts_df))
    first_hour = counts_df.select(epoch_hour(utc_midnight(F.min("month")))).scalar()
    baseline_window = (
        Window.partitionBy(ZONE, pmod("hour_no", HOURS_PER_WEEK))
        .orderBy("hour_no")
        .rangeBetween(-baseline_weeks * HOURS_PER_WEEK, -1)
    )
    lift_rank = row_number().over(
        Window.partitionBy("month").orderBy(desc("lift"), "hour_no", ZONE)
    )
    return (
        counts_df.filter(isnotnull(ZONE))
        .withColumn(
            "baseline",
            coalesce(F.sum("trips").over(baseline_window), lit(0)) / baseline_weeks,
        )
        .filter(col("hour_no") >= first_hour + baseline_weeks * HOURS_PER_WEEK)
        .withColumns(
            {
                "lift": expr("trips / (baseline + 1)"),
                "hour_start": hour_start(col("hour_no")),
            }
        )
        .select(
            "month",
            lift_rank.alias("place"),
            ZONE,
            "hour_start",
            "trips",
            "baseline",
            "lift",
        )
        .filter(col("place") <= top_n)
    )


def compute_monthly_growth(facts_df: DataFrame) -> DataFrame:
    """Return each zone's monthly trip count and rank, with the previous calendar month's values and the growth ratio."""
    zone_window = Window.partitionBy(ZONE).orderBy("month")
    is_consecutive_month = lag("month").over(zone_window) == add_months("month", -1)
    return (
        facts_df.filter(isnotnull(ZONE))
        .groupBy("month", ZONE)
        .agg(count("*").alias("trips"))
        .withColumn(
            "place", rank().over(Window.partitionBy("month").orderBy(desc("trips")))
        )
        .withColumns(
            {
                "previous_trips": when(
                    is_consecutive_month, lag("trips").over(zone_window)
                ).otherwise(0),
                "previous_place": when(
                    is_consecutive_month, lag("place").over(zone_window)
                ),
            }
        )
        .withColumn("growth_ratio", try_divide("trips", "previous_trips"))
    )
