"""Read cleaned datasets from an input directory as DataFrames."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tripmart.operators import zones
from tripmart.operators.merging import keep_latest_version
from tripmart.operators.polygons import with_named_system
from tripmart.operators.trips import clean_trips
from tripmart.sinks.tables import MonthPartitionedTable, SnapshotTable, gather_by_month
from tripmart.sources.inputs import read_input
from tripmart.sources.zone_archives import decode_archives, get_features
from tripmart.sources.zone_csv import parse_zone_csv, get_zone_rows

# Up to this many months, each task writes a reasonably sized file per month, so repartitioning isn't worth a shuffle.
_MONTHS_PER_TASK = 12


def read_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned trips from each month's first issue."""
    return clean_trips(read_input(spark, data_dir, "raw_trips"))


def read_reissued_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned trips from every reissue, with their `issue_no`."""
    return clean_trips(
        read_input(spark, data_dir, "reissued_trips"), carry=["issue_no"]
    )


def read_latest_issue_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned trips from each reissued month's latest issue, even if that issue has no valid rows."""
    return clean_trips(
        keep_latest_version(
            read_input(spark, data_dir, "reissued_trips"), ["file_month"], "issue_no"
        )
    )


def read_city_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the city's zone polygons, with their coordinate `system`."""
    return with_named_system(read_input(spark, data_dir, "zone_shapes"))


def dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the location dimension from the city's zone lookup and polygons."""
    lookup_df = zones.clean_zones(read_input(spark, data_dir, "zone_lookup"))
    return zones.dim_locations(
        lookup_df, zones.clean_zone_geometry(read_city_features(spark, data_dir))
    )


def read_released_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lookup rows from all zone releases, with their `release_id`."""
    return get_zone_rows(parse_zone_csv(read_input(spark, data_dir, "zone_csv_files")))


def read_released_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the polygons from all zone releases, with their `release_id`."""
    return get_features(decode_archives(read_input(spark, data_dir, "zone_archives")))


def seed_facts(table: MonthPartitionedTable, data_dir: str) -> None:
    """Seed a month-partitioned table with trip facts. Like `seed_table`, does nothing if the table exists."""
    if not table.exists():
        raw_df = read_input(table.spark, data_dir, "raw_trips")
        should_repartition = (
            raw_df.select("file_month").distinct().count() > _MONTHS_PER_TASK
        )
        table.replace(
            (
                clean_trips(raw_df, arrange=gather_by_month)
                if should_repartition
                else clean_trips(raw_df)
            ),
            clustered=True,
        )


def seed_table(
    table: SnapshotTable | MonthPartitionedTable,
    read_dataset: Callable[[SparkSession, str], DataFrame],
    data_dir: str,
) -> None:
    """Seed a table from a dataset if it does not exist. An existing table is left as is, preserving later loads."""
    if not table.exists():
        table.replace(read_dataset(table.spark, data_dir))
