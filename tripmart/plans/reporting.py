"""Build the five report tables from the warehouse.

Each job reads the warehouse tables in its output directory, first seeding them from its input if they do not exist.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tripmart.months import lookup_by_month
from tripmart.operators.merging import union_all
from tripmart.operators.reports import (
    REPORTS,
    WAREHOUSE_TIME_ZONE,
    Report,
    monthly_totals,
)
from tripmart.plans import datasets
from tripmart.plans.corrections import upsert_reissued
from tripmart.plans.lakehouse import Lakehouse
from tripmart.sinks.tables import WriteResult
from tripmart.sources.inputs import read_input
from tripmart.workspace import run_concurrently


def build_report(
    lake: Lakehouse, name: str, day_zone: str = WAREHOUSE_TIME_ZONE
) -> DataFrame:
    """Rebuild one report table from the stored warehouse tables and return it."""
    report_df = REPORTS[name].from_facts(
        lake.warehouse_facts.read(), lake.warehouse_dimension.read(), day_zone
    )
    lake.reports[name].replace(report_df)
    return lake.reports[name].read()


def refresh_reports(
    lake: Lakehouse, day_zone: str = WAREHOUSE_TIME_ZONE, *, in_full: bool = False
) -> list[WriteResult]:
    """Refresh all five report tables with a single scan of the stale fact partitions, or all of them if `in_full`.

    Other months reuse their stored subtotals. These record the partition version and `day_zone` they were computed
    from, so changes made by any load are detected. A dimension change does not require rescanning any facts.
    """
    fact_table = lake.warehouse_facts
    totals_table = lake.monthly_totals
    current_versions = {
        month: f"{day_zone} {fact_table.version(month)}"
        for month in fact_table.months()
    }
    stored_versions = (
        dict(totals_table.read().select("month", "basis").distinct().collect())
        if totals_table.exists()
        else {}
    )
    stale_months = [
        month
        for month in {*current_versions, *totals_table.months()}
        if in_full or stored_versions.get(month) != current_versions.get(month)
    ]
    if stale_months:
        source_version = lookup_by_month(
            {month: current_versions.get(month, "") for month in stale_months}
        )
        totals_table.replace(
            monthly_totals(fact_table.read(stale_months), day_zone).withColumn(
                "basis", source_version
            ),
            stale_months,
        )
    return publish_reports(lake, totals_table.read())


def publish_reports(lake: Lakehouse, totals_df: DataFrame) -> list[WriteResult]:
    """Rebuild all five report tables from the subtotals of every month."""
    dimension_df = lake.warehouse_dimension.read()

    def publish(report: Report) -> WriteResult:
        return lake.reports[report.name].replace(
            report.from_monthly_totals(totals_df, dimension_df)
        )

    return run_concurrently(
        lake.spark, *(partial(publish, report) for report in REPORTS.values())
    )


def read_reports(lake: Lakehouse) -> DataFrame:
    """Return the union of the five stored reports in long format: `(report, label, hour, value)`."""
    return union_all(
        report.in_long_form(lake.reports[name].read())
        for name, report in REPORTS.items()
    )


def payment_count_per_type(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report the number of trips per payment type."""
    return build_report(
        _seed_lake_with_facts(spark, data_dir, out_dir), "payment_count_per_type"
    )


def pickup_zone_count(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report the number of trips per pickup zone name."""
    return build_report(
        _seed_lake_with_star_schema(spark, data_dir, out_dir), "pickup_zone_count"
    )


def total_revenue_per_day(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    day_zone: str = WAREHOUSE_TIME_ZONE,
) -> DataFrame:
    """Report the revenue per weekday in the `day_zone` time zone."""
    return build_report(
        _seed_lake_with_facts(spark, data_dir, out_dir),
        "total_revenue_per_day",
        day_zone,
    )


def total_tips_per_2_hours(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report the number of tipped trips per two-hour bucket of the UTC day."""
    return build_report(
        _seed_lake_with_facts(spark, data_dir, out_dir), "total_tips_per_2_hours"
    )


def total_trip_per_day_and_hour(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    day_zone: str = WAREHOUSE_TIME_ZONE,
) -> DataFrame:
    """Report the number of trips per weekday (in the `day_zone` time zone) and UTC hour."""
    return build_report(
        _seed_lake_with_facts(spark, data_dir, out_dir),
        "total_trip_per_day_and_hour",
        day_zone,
    )


def materialize_reports(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    day_zone: str = WAREHOUSE_TIME_ZONE,
) -> DataFrame:
    """Rebuild all five reports from a single scan of the fact table and return their union."""
    lake = _seed_lake_with_star_schema(spark, data_dir, out_dir)
    refresh_reports(lake, day_zone, in_full=True)
    return read_reports(lake)


def refresh_reports_incrementally(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    day_zone: str = WAREHOUSE_TIME_ZONE,
) -> DataFrame:
    """Upsert the reissued trips and refresh the reports, recomputing only the changed months.

    Runs a full refresh first if the reports have never been built.
    """
    lake = _seed_lake_with_star_schema(spark, data_dir, out_dir)
    if not lake.monthly_totals.exists():
        refresh_reports(lake, day_zone)
    upsert_reissued(lake, read_input(spark, data_dir, "reissued_trips"))
    refresh_reports(lake, day_zone)
    return read_reports(lake)


def _seed_lake_with_facts(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> Lakehouse:
    lake = Lakehouse(spark, out_dir)
    datasets.seed_facts(lake.warehouse_facts, data_dir)
    return lake


def _seed_lake_with_star_schema(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> Lakehouse:
    lake = Lakehouse(spark, out_dir)
    run_concurrently(
        spark,
        lambda: datasets.seed_facts(lake.warehouse_facts, data_dir),
        lambda: datasets.seed_table(
            lake.warehouse_dimension, datasets.dimension, data_dir
        ),
    )
    return lake
