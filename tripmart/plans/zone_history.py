"""SCD Type 2 history of the zone names and boroughs that the upsert overwrites, used to explain past zone reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    isnan,
    lag,
    lead,
    lit,
    row_number,
    struct,
)

from tripmart.plans import datasets
from tripmart.plans.lakehouse import Lakehouse
from tripmart.plans.zone_releases import build_released_dimension
from tripmart.schemas import INT, LONG, STRING, make_schema
from tripmart.sinks.tables import SnapshotTable
from tripmart.sources import zone_archives, zone_csv
from tripmart.sources.inputs import read_input
from tripmart.workspace import create_small_dataframe, materialize, temporary_scratch

HISTORY_SCHEMA = make_schema(
    location_id=INT,
    version_no=INT,
    borough=STRING,
    zone=STRING,
    from_release=LONG,
    to_release=LONG,
)

_PROGRESS_SCHEMA = make_schema(last_release=LONG)


def history_table(lake: Lakehouse) -> SnapshotTable:
    """Return the history table, with one row per zone and version.

    `from_release` is null for the initial load, and `to_release` is null for current versions.
    """
    return lake.table("warehouse/zone_history", HISTORY_SCHEMA)


def zone_names_by_release(dimension_rows: DataFrame) -> DataFrame:
    """Return the borough and zone of the largest shape per id and release. Ties go to the name that sorts first."""
    area = col("shape_area")
    largest_shape = F.min(struct(~isnan(area), -area, "borough", "zone")).alias("main")
    largest_shapes = dimension_rows.groupBy(
        "location_id", col("release_id").alias("from_release")
    ).agg(largest_shape)
    return largest_shapes.select(
        "location_id", "main.borough", "main.zone", "from_release"
    )


def build_version_history(zone_names: DataFrame) -> DataFrame:
    """Build the history from `zone_names_by_release` rows, starting a new version when the borough or zone changes.

    A zone has at most one name per release, which bounds the size of each window partition.
    """
    window = Window.partitionBy("location_id").orderBy(asc_nulls_first("from_release"))
    name = struct("borough", "zone")
    changes = zone_names.withColumn(
        "is_repeat", name.eqNullSafe(lag(name).over(window))
    ).filter("NOT is_repeat")
    version_columns = {
        "version_no": row_number().over(window),
        "to_release": lead("from_release").over(window),
    }
    return changes.withColumns(version_columns).select(*HISTORY_SCHEMA.names)


def extend_history(lake: Lakehouse, csv_files: DataFrame, archives: DataFrame) -> None:
    """Update the stored history incrementally, decoding only the releases after the last one processed."""
    history = history_table(lake)
    checkpoint = lake.table("warehouse/zone_history_progress", _PROGRESS_SCHEMA)
    # Check the history too, as it can be ahead of the checkpoint if a run failed between the two writes.
    high_water_mark = (
        checkpoint.read()
        .union(history.read().select("from_release"))
        .agg(F.max("last_release"))
        .first()[0]
    )
    if high_water_mark is not None:
        csv_files, archives = (
            df.filter(col("release_id") > high_water_mark)
            for df in (csv_files, archives)
        )
    latest_release = (
        csv_files.select("release_id")
        .union(archives.select("release_id"))
        .agg(F.max("release_id"))
        .first()[0]
    )
    if latest_release is None:
        return
    with temporary_scratch(lake.spark):
        features = materialize(
            zone_archives.get_features(zone_archives.decode_archives(archives))
        )
        names = zone_names_by_release(
            build_released_dimension(
                zone_csv.get_zone_rows(zone_csv.parse_zone_csv(csv_files)), features
            )
        )
        history.replace(
            build_version_history(history.read().select(*names.columns).union(names))
        )
    checkpoint.replace(
        create_small_dataframe(lake.spark, [(latest_release,)], _PROGRESS_SCHEMA)
    )


def track_zone_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update and return the history of zone names and boroughs, seeding it from the city's zones on the first run."""
    lake = Lakehouse(spark, out_dir)
    if not history_table(lake).exists():
        initial_dimension = datasets.dimension(spark, data_dir).withColumn(
            "release_id", lit(None).cast("long")
        )
        history_table(lake).replace(
            build_version_history(zone_names_by_release(initial_dimension))
        )
    extend_history(
        lake,
        read_input(spark, data_dir, "zone_csv_files"),
        read_input(spark, data_dir, "zone_archives"),
    )
    return history_table(lake).read()
