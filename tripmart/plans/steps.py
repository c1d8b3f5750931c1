"""Individual pipeline steps, each run in isolation on a full input directory.

Use these to inspect one step's output when a month loses rows or a zone goes missing. The zone steps run on the
release files, so each row includes its `release_id`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tripmart.functions import times
from tripmart.months import collect_distinct_months, parse_month
from tripmart.operators import merging, ordering, polygons, trips, zones
from tripmart.operators.joins import broadcast_if_small
from tripmart.operators.reports import WAREHOUSE_TIME_ZONE
from tripmart.plans import corrections, datasets, operational, trip_loads, zone_releases
from tripmart.plans.lakehouse import PICKUP_SORT_COLUMNS, FACT_KEY, Lakehouse
from tripmart.schemas import FACT_COLUMNS
from tripmart.sources.inputs import read_legacy_trips, read_input


def scan_parquet_table(
    spark: SparkSession, data_dir: str, *, table: str = "source_trips"
) -> DataFrame:
    """Read an input table with its declared schema."""
    return read_input(spark, data_dir, table)


def scan_parquet_month(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    month_key: str = "2024-01-01"
) -> DataFrame:
    """Land all months in bronze and read one back, scanning only that month's partition."""
    month = parse_month(month_key)
    raw = _raw(spark, data_dir)
    lake = Lakehouse(spark, out_dir)
    trip_loads.land_trips(lake, raw, collect_distinct_months(raw, "file_month"))
    return lake.bronze_trips.read([month])


def sink_parquet_month(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Land all months in bronze, overwrite reissued months with their latest issue, and return the bronze table."""
    reissues = read_input(spark, data_dir, "reissued_trips")
    lake = Lakehouse(spark, out_dir)
    for batch in (
        _raw(spark, data_dir),
        merging.keep_latest_version(reissues, ["file_month"], "issue_no"),
    ):
        trip_loads.land_trips(lake, batch, collect_distinct_months(batch, "file_month"))
    return lake.bronze_trips.read()


def sink_parquet_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite the lakehouse copy of the operational table and return it."""
    table = operational.source_table(Lakehouse(spark, out_dir))
    table.replace(read_input(spark, data_dir, "source_trips"))
    return table.read()


def append_columns(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append every issue's facts with an empty column list, which selects all columns, and return the table."""
    return corrections.append_listed_columns(spark, data_dir, out_dir, columns=())


def replace_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite the city's lookup with the released lookups using a keyless upsert, and return the table."""
    table = Lakehouse(spark, out_dir).bronze_zones
    table.replace(read_input(spark, data_dir, "zone_lookup"))
    table.upsert(datasets.read_released_lookup(spark, data_dir), keys=())
    return table.read()


def delete_matching_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the delete phase of an upsert: drop facts whose key is in the latest issue of a reissued month."""
    batch = datasets.read_latest_issue_facts(spark, data_dir)
    return merging.delete_matching_keys(
        datasets.read_facts(spark, data_dir), batch, FACT_KEY, by_month=True
    )


def upsert_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result of upserting the latest issues into the facts, without writing a table."""
    batch = datasets.read_latest_issue_facts(spark, data_dir)
    return merging.upsert_by_key(
        datasets.read_facts(spark, data_dir), batch, FACT_KEY, by_month=True
    )


def assign_trip_id(
    spark: SparkSession, data_dir: str, *, first_id: int = 1
) -> DataFrame:
    """Assign consecutive ids to the operational trips in pickup order, keeping the old id as `former_trip_id`."""
    source = read_input(spark, data_dir, "source_trips").withColumnRenamed(
        "trip_id", "former_trip_id"
    )
    return operational.number_by_pickup(source, first_id)


def dedup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw rows within each monthly file."""
    return trips.dedup_rows(_raw(spark, data_dir))


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw rows, then drop the store-and-forward flag, which can reintroduce duplicates."""
    return dedup_rows(spark, data_dir).drop("store_and_fwd_flag")


def cast_trip_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the loosely typed legacy trips to the fact table's types. Unparseable values become null."""
    return trips.cast_trip_columns(read_legacy_trips(spark, data_dir))


def filter_code_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the raw rows with valid vendor and rate codes."""
    return trips.filter_code_ranges(_raw(spark, data_dir))


def filter_month_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the raw rows whose pickup and dropoff both fall within their file's month."""
    return trips.filter_month_window(_raw(spark, data_dir))


def filter_non_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the raw rows with a missing or negative count, distance or amount."""
    return trips.filter_non_negative(_raw(spark, data_dir))


def default_payment_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace invalid payment codes in the raw rows with the code for `Unknown`."""
    return trips.default_payment_type(_raw(spark, data_dir))


def decode_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the vendor, rate and payment codes in the raw rows to their labels."""
    return trips.decode_codes(_raw(spark, data_dir))


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the raw columns to match the fact table."""
    return trips.rename_columns(_raw(spark, data_dir))


def trip_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trip duration in minutes for every raw row, valid or not."""
    return _read_unfiltered_facts(spark, data_dir).select(
        "pickup_datetime", "dropoff_datetime", "trip_duration"
    )


def trip_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trip key for every raw row, valid or not, so a key can be traced to its source file."""
    return _read_unfiltered_facts(spark, data_dir).selectExpr(
        "month AS file_month", "pickup_datetime", "trip_key"
    )


def sort_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the raw rows by pickup time. Rows from meters with an incorrect clock sort first or last."""
    return ordering.sort_rows(_raw(spark, data_dir), ["tpep_pickup_datetime"])


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the silver layer: the cleaned trips for all months, in pickup order."""
    return ordering.sort_rows(datasets.read_facts(spark, data_dir), PICKUP_SORT_COLUMNS)


def fact_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the warehouse load: the 20 fact columns for all months."""
    return datasets.read_facts(spark, data_dir).select(*FACT_COLUMNS)


def weekday_name(
    spark: SparkSession, data_dir: str, *, day_zone: str = WAREHOUSE_TIME_ZONE
) -> DataFrame:
    """Return each fact's pickup weekday, as used in the reports."""
    return _read_pickups(spark, data_dir).withColumn(
        "day", times.weekday_name("pickup_datetime", day_zone)
    )


def hour_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fact's pickup hour, as used in the reports."""
    return _read_pickups(spark, data_dir).withColumn(
        "hour", times.hour_of_day("pickup_datetime")
    )


def two_hour_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fact's pickup hour and two-hour bucket, as used in the reports."""
    return hour_of_day(spark, data_dir).withColumn(
        "time_range", times.two_hour_range(col("hour"))
    )


def join_pickup_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each fact to its pickup boroughs and zones, as used in the zone report."""
    dimension = broadcast_if_small(datasets.dimension(spark, data_dir))
    joined = zones.join_pickup_zone(datasets.read_facts(spark, data_dir), dimension)
    return joined.select("trip_key", "pickup_location_id", "borough", "zone")


def drop_null_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the released lookup rows that have a missing value."""
    return zones.drop_null_rows(datasets.read_released_lookup(spark, data_dir))


def cast_zone_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename and cast the released polygons' attributes to match the dimension schema."""
    return zones.cast_zone_columns(
        datasets.read_released_features(spark, data_dir).drop(
            "objectid", "rings", "crs_text"
        )
    )


def reproject_polygons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproject every vertex of the released polygons to longitude and latitude."""
    features = polygons.with_described_system(
        datasets.read_released_features(spark, data_dir)
    )
    return polygons.reproject_polygons(features, "release_id", "feature_no")


def polygon_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the centroids of the released polygons in each file's native units, regardless of CRS."""
    return polygons.unprojected_centroids(
        datasets.read_released_features(spark, data_dir), "release_id", "feature_no"
    )


def dim_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dimension rows that each release would load."""
    lookup = datasets.read_released_lookup(spark, data_dir)
    features = datasets.read_released_features(spark, data_dir)
    return zone_releases.build_released_dimension(lookup, features)


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "raw_trips")


def _read_unfiltered_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips.to_facts(trips.cast_trip_columns(_raw(spark, data_dir)))


def _read_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    return datasets.read_facts(spark, data_dir).select("trip_key", "pickup_datetime")
