"""Definitions of the five standard reports.

Each report sums one of three additive measures: `trips`, `tipped_trips` or `revenue`. It is defined once over a
`totals` DataFrame and gives the same result for trip-level rows (`trip_report_measures`) as for stored monthly
aggregates (`monthly_totals`). Full builds, incremental refreshes and streaming jobs therefore share one definition.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, coalesce, col, expr, grouping, lit, when
from pyspark.sql.types import StructType

from tripmart.functions.times import hour_of_day, two_hour_range, weekday_name
from tripmart.operators.zones import join_pickup_zone
from tripmart.schemas import DATE, DOUBLE, INT, LONG, STRING, make_schema

# Weekdays use the warehouse time zone while hours use UTC. Pass "UTC" to derive both in the same time zone.
WAREHOUSE_TIME_ZONE = "Asia/Ho_Chi_Minh"

MONTHLY_TOTALS_SCHEMA = make_schema(
    month=DATE,
    grain=STRING,
    payment_type=STRING,
    pickup_location_id=INT,
    day=STRING,
    hour=INT,
    trips=LONG,
    tipped_trips=LONG,
    revenue=DOUBLE,
)

_MEASURES = ("trips", "tipped_trips", "revenue")
_GRAINS = {
    "payment": ["payment_type"],
    "zone": ["pickup_location_id"],
    "time": ["day", "hour"],
}


def trip_report_measures(
    facts: DataFrame, weekday_tz: str = WAREHOUSE_TIME_ZONE
) -> DataFrame:
    """Add the pickup weekday, pickup hour and additive report measures to each fact row."""
    return facts.withColumns(
        {
            "day": weekday_name("pickup_datetime", weekday_tz),
            "hour": hour_of_day("pickup_datetime"),
            "trips": lit(1),
            "tipped_trips": expr("CAST(tip_amount > 0 AS INT)"),
            "revenue": expr("CAST(total_amount AS DOUBLE)"),
        }
    )


def monthly_totals(
    facts: DataFrame, weekday_tz: str = WAREHOUSE_TIME_ZONE
) -> DataFrame:
    """Aggregate batch or streaming facts into monthly subtotals at all three report grains in a single pass."""
    grouping_sets = [["month", *columns] for columns in _GRAINS.values()]
    grain = coalesce(
        *(when(grouping(columns[0]) == 0, name) for name, columns in _GRAINS.items())
    )
    return (
        trip_report_measures(facts, weekday_tz)
        .groupingSets(
            grouping_sets,
            "month",
            *(name for columns in _GRAINS.values() for name in columns),
        )
        .agg(grain.alias("grain"), *(F.sum(name).alias(name) for name in _MEASURES))
        .select(*MONTHLY_TOTALS_SCHEMA.names)
    )


def payment_count_per_type(totals: DataFrame) -> DataFrame:
    """Count trips per payment type. Trips with a null payment type form their own group."""
    return totals.groupBy("payment_type").agg(F.sum("trips").alias("count"))


def pickup_zone_count(totals: DataFrame, dimension: DataFrame) -> DataFrame:
    """Count trips per pickup zone name, merging zones that share one. A trip counts once per matching dimension row."""
    trips_by_location = totals.groupBy("pickup_location_id").agg(
        F.sum("trips").alias("trips")
    )
    return (
        join_pickup_zone(trips_by_location, dimension)
        .groupBy("zone")
        .agg(F.sum("trips").alias("count"))
    )


def total_revenue_per_day(totals: DataFrame) -> DataFrame:
    """Sum revenue per weekday, rounded to the cent using half-even rounding."""
    return totals.groupBy("day").agg(bround(F.sum("revenue"), 2).alias("total_revenue"))


def total_tips_per_2_hours(totals: DataFrame) -> DataFrame:
    """Count tipped trips per two-hour slot of the day."""
    return (
        totals.filter("tipped_trips > 0")
        .groupBy(two_hour_range(col("hour")).alias("time_range"))
        .agg(F.sum("tipped_trips").alias("count"))
    )


def total_trip_per_day_and_hour(totals: DataFrame) -> DataFrame:
    """Count trips per weekday and hour."""
    return totals.groupBy("day", "hour").agg(F.sum("trips").alias("trip_count"))


@dataclass(frozen=True)
class Report:
    """A report table definition. The last column of `schema` is the measure, and the others form the grouping key."""

    summarize: Callable[..., DataFrame]
    grain: str
    schema: StructType

    @property
    def name(self) -> str:
        return self.summarize.__name__

    @property
    def group_key(self) -> list[str]:
        return self.schema.names[:-1]

    @property
    def needs_dimension(self) -> bool:
        return self.grain == "zone"

    def from_facts(
        self,
        facts: DataFrame,
        dimension: DataFrame,
        weekday_tz: str = WAREHOUSE_TIME_ZONE,
    ) -> DataFrame:
        """Build the report from trip facts, reading only the required columns."""
        return self._build(trip_report_measures(facts, weekday_tz), dimension)

    def from_monthly_totals(self, totals: DataFrame, dimension: DataFrame) -> DataFrame:
        """Build the report from monthly aggregates without scanning the fact table."""
        return self._build(totals.filter(col("grain") == self.grain), dimension)

    def in_long_form(self, report_df: DataFrame) -> DataFrame:
        """Convert report rows to the long format `(report, label, hour, value)` shared by all five reports."""
        return report_df.selectExpr(
            f"'{self.name}' AS report",
            f"`{self.group_key[0]}` AS label",
            "hour" if "hour" in self.group_key else "CAST(NULL AS INT) AS hour",
            f"CAST(`{self.schema.names[-1]}` AS DOUBLE) AS value",
        )

    def _build(self, totals: DataFrame, dimension: DataFrame) -> DataFrame:
        return (
            self.summarize(totals, dimension)
            if self.needs_dimension
            else self.summarize(totals)
        )


REPORTS = {
    report.name: report
    for report in (
        Report(
            payment_count_per_type,
            "payment",
            make_schema(payment_type=STRING, count=LONG),
        ),
        Report(pickup_zone_count, "zone", make_schema(zone=STRING, count=LONG)),
        Report(
            total_revenue_per_day, "time", make_schema(day=STRING, total_revenue=DOUBLE)
        ),
        Report(
            total_tips_per_2_hours, "time", make_schema(time_range=STRING, count=LONG)
        ),
        Report(
            total_trip_per_day_and_hour,
            "time",
            make_schema(day=STRING, hour=INT, trip_count=LONG),
        ),
    )
}
