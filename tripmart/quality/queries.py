"""Entry points for running the data quality checks on an input directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tripmart.months import collect_distinct_months, parse_month, filter_months
from tripmart.operators.joins import filter_duplicate_keys
from tripmart.operators.merging import union_all
from tripmart.operators.trips import clean_trips
from tripmart.operators.zones import (
    clean_zone_geometry,
    clean_zones,
    compute_zone_centroids,
)
from tripmart.plans import datasets
from tripmart.plans.lakehouse import Lakehouse
from tripmart.quality import comparisons, deliveries, facts, feed, zones
from tripmart.schemas import TRIP_TIME_COLUMNS
from tripmart.sources.inputs import read_input


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows left after each cleaning stage, per trip month and zone input, to show where rows are dropped."""
    null_month = lit(None).cast("date")
    lookup = read_input(spark, data_dir, "zone_lookup")
    centroids = compute_zone_centroids(datasets.read_city_features(spark, data_dir))
    counts = {
        "trips": deliveries.trip_stage_counts(read_input(spark, data_dir, "raw_trips")),
        "zones": zones.zone_stage_counts(lookup).withColumn("month", null_month),
        "zone_geometry": zones.zone_stage_counts(centroids).withColumn(
            "month", null_month
        ),
    }
    combined = union_all(
        df.withColumn("dataset", lit(name)) for name, df in counts.items()
    )
    return combined.select("dataset", "month", "stage", "row_count")


def quarantine_rejected_trips(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the rejected trips and all their rejection reasons to `audit/rejected_trips`, and return the table."""
    raw = read_input(spark, data_dir, "raw_trips")
    rejected = deliveries.find_rejected_trips(raw).withColumnRenamed(
        "file_month", "month"
    )
    quarantine = Lakehouse(spark, out_dir).monthly_table(
        "audit/rejected_trips", rejected.schema
    )
    quarantine.replace(rejected, collect_distinct_months(raw, "file_month"))
    return quarantine.read().withColumnRenamed("month", "file_month")


def decode_trip_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels and row count for each combination of vendor, rate and payment code in the raw trips."""
    return deliveries.count_code_combinations(read_input(spark, data_dir, "raw_trips"))


def profile_trip_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the numeric columns of each monthly file to detect empty or drifting columns before a load."""
    return deliveries.profile_columns(read_input(spark, data_dir, "raw_trips"))


def out_of_month_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips rejected only because they are in another month's file or cross a month boundary."""
    return deliveries.count_out_of_month_trips(read_input(spark, data_dir, "raw_trips"))


def trip_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate trip keys in the facts and the columns in which their rows differ.

    Trips sharing a key have the same pickup and dropoff times, so only the few rows with duplicate timestamps are
    cleaned and compared.
    """
    candidates = filter_duplicate_keys(
        read_input(spark, data_dir, "raw_trips"), TRIP_TIME_COLUMNS
    )
    return facts.find_key_collisions(clean_trips(candidates))


def check_warehouse_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the facts per month that violate the non-null, integer range or timestamp precision constraints."""
    return facts.count_constraint_violations(datasets.read_facts(spark, data_dir))


def fare_total_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile trip totals with the sum of their itemized charges, per month and vendor."""
    return facts.count_total_mismatches(datasets.read_facts(spark, data_dir))


def monthly_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure month-over-month distribution drift in trip distance, duration and total amount."""
    return facts.distribution_drift(datasets.read_facts(spark, data_dir))


def reissue_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips that each reissue added, removed or changed."""
    raw = read_input(spark, data_dir, "raw_trips")
    reissues = read_input(spark, data_dir, "reissued_trips")
    return comparisons.diff_issues(raw, reissues)


def reconcile_source_with_files(
    spark: SparkSession, data_dir: str, *, month_key: str = "2024-04-01"
) -> DataFrame:
    """Reconcile the operational trip table with one monthly file, per pickup date."""
    file_rows = filter_months(
        read_input(spark, data_dir, "raw_trips"), [parse_month(month_key)], "file_month"
    )
    return comparisons.reconcile(file_rows, read_input(spark, data_dir, "source_trips"))


def repeated_source_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate rows that were loaded into the operational table under new ids."""
    return comparisons.find_duplicate_rows(read_input(spark, data_dir, "source_trips"))


def zone_join_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the zones dropped from the dimension because the lookup and polygons do not match, with the reason."""
    lookup = clean_zones(read_input(spark, data_dir, "zone_lookup"))
    return zones.find_join_mismatches(
        lookup, clean_zone_geometry(datasets.read_city_features(spark, data_dir))
    )


def location_id_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the facts' location ids against the dimension to find trips that a zone report drops or double-counts."""
    return zones.id_coverage(
        datasets.read_facts(spark, data_dir), datasets.dimension(spark, data_dir)
    )


def feed_lateness_by_grace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the live feed trips that would arrive too late for their hourly window, per vendor and grace period."""
    return feed.lateness_by_grace(read_input(spark, data_dir, "trip_feed"))


def feed_silences(
    spark: SparkSession, data_dir: str, *, least_seconds: int = 3600
) -> DataFrame:
    """Find gaps of at least `least_seconds` in each vendor's live feed messages."""
    return feed.find_feed_gaps(read_input(spark, data_dir, "trip_feed"), least_seconds)
