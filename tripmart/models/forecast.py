"""One-month forecasts of hourly pickups per zone, based on the weekly seasonality of earlier months."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    explode,
    expr,
    get,
    isnotnull,
    lit,
    months_between,
    pmod,
    sequence,
    try_divide,
    weekday,
)

from tripmart.analytics.demand import ZONE, count_hourly_trips
from tripmart.functions.times import (
    HOURS_PER_WEEK,
    hour_start,
    hours_of_month,
    utc_date,
)
from tripmart.months import collect_distinct_months
from tripmart.workspace import materialize, repartition_for_fanout

# Exponential decay per month of age, so that the forecast tracks growth and decline.
_MONTHLY_DECAY = 0.8
# Expected trip counts at which a zone's own pattern weighs as much as the prior: per day type, and per day of the week.
_DAILY_PRIOR_STRENGTH = 4
_WEEKLY_PRIOR_STRENGTH = 200


def forecast_demand(facts: DataFrame, month: date) -> DataFrame:
    """Return actual and predicted trips for every hour of `month`, for each zone with earlier pickups."""
    counts = materialize(count_hourly_trips(facts.filter(col("month") <= month)))
    history = counts.filter(col("month") < month)
    hours = hours_of_month(lit(month))
    first_hour = array_min(hours) + pmod(
        col("slot") - _hour_of_week(array_min(hours)), HOURS_PER_WEEK
    )
    return (
        _estimate_weekly_rates(
            history.filter(isnotnull(ZONE)), collect_distinct_months(history) or [month]
        )
        .withColumn(
            "hour_no",
            explode(sequence(first_hour, array_max(hours), lit(HOURS_PER_WEEK))),
        )
        .join(counts.filter(col("month") == month), [ZONE, "hour_no"], "left")
        .fillna(0, "trips")
        .select(
            ZONE,
            hour_start(col("hour_no")).alias("hour_start"),
            "trips",
            col("rate").alias("predicted_trips"),
        )
    )


def _estimate_weekly_rates(history: DataFrame, months: Sequence[date]) -> DataFrame:
    """Estimate each zone's pickup rate per `slot`, the hour of the week starting on Monday.

    The baseline is the citywide seasonality scaled to the zone's volume. It is adjusted by the zone's own hourly pattern
    per day type (weekday or weekend), then per day of the week, with gamma-Poisson shrinkage at each step.
    """
    weight = F.pow(lit(_MONTHLY_DECAY), months_between(lit(months[-1]), "month"))
    weighted = history.select(
        ZONE,
        _hour_of_week(col("hour_no")).alias("slot"),
        (col("trips") * weight).alias("seen"),
    )
    slot_counts = weighted.groupBy(ZONE, "slot").agg(F.sum("seen").alias("seen"))
    zones = repartition_for_fanout(slot_counts.select(ZONE).distinct(), ZONE)
    grid = zones.withColumn("slot", expr(f"explode(sequence(0, {HOURS_PER_WEEK - 1}))"))

    zone_window = Window.partitionBy(ZONE)
    daily_window = Window.partitionBy(ZONE, expr("slot >= 5 * 24"), expr("slot % 24"))
    observed = col("seen")
    expected = col("expected")
    daily_factor = (F.sum(observed).over(daily_window) + _DAILY_PRIOR_STRENGTH) / (
        F.sum(expected).over(daily_window) + _DAILY_PRIOR_STRENGTH
    )
    weekly_factor = (observed + _WEEKLY_PRIOR_STRENGTH) / (
        expected + _WEEKLY_PRIOR_STRENGTH
    )
    exposure = get(lit(_weighted_weekday_counts(months)), expr("int(slot / 24)"))
    return (
        grid.join(slot_counts, [ZONE, "slot"], "left")
        .fillna(0, "seen")
        .withColumn("citywide", F.sum(observed).over(Window.partitionBy("slot")))
        .withColumn(
            "expected",
            F.sum(observed).over(zone_window)
            * try_divide("citywide", F.sum("citywide").over(zone_window)),
        )
        .withColumn("expected", expected * daily_factor)
        .select(
            ZONE,
            "slot",
            coalesce(expected * weekly_factor / exposure, lit(0.0)).alias("rate"),
        )
    )


def _hour_of_week(hour_no: Column) -> Column:
    return (weekday(utc_date(hour_start(hour_no))) * 24 + pmod(hour_no, 24)).cast("int")


def _weighted_weekday_counts(months: Sequence[date]) -> list[float]:
    """Count each day of the week in `months`, Monday first, using the same decay weights as the trip counts."""
    counts, latest_month = [0.0] * 7, months[-1]
    for month in months:
        age_months = (
            12 * (latest_month.year - month.year) + latest_month.month - month.month
        )
        for day in (month + timedelta(offset) for offset in range(31)):
            counts[day.weekday()] += (
                _MONTHLY_DECAY**age_months if day.month == month.month else 0
            )
    return counts
