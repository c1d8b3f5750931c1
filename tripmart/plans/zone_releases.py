"""Load subsequent zone data releases. A release is a lookup CSV file and a zipped shapefile sharing a `release_id`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, isnull, lit, when

from tripmart.functions.geometry import bounds, point_count, ring_count
from tripmart.operators import zones
from tripmart.operators.merging import union_all
from tripmart.operators.polygons import polygon_centroids, with_described_system
from tripmart.plans import datasets
from tripmart.plans.lakehouse import LOCATION_KEY, Lakehouse
from tripmart.schemas import SHAPE_ATTRIBUTES_SCHEMA
from tripmart.sinks.tables import WriteResult
from tripmart.sources import zone_archives, zone_csv
from tripmart.sources.inputs import read_input
from tripmart.workspace import materialize, run_concurrently, temporary_scratch

RELEASE_KEY = ("release_id",)


def build_released_dimension(lookup: DataFrame, features: DataFrame) -> DataFrame:
    """Build dimension rows by cleaning the lookup and polygons and joining them within each release."""
    geometry = zones.clean_zone_geometry(with_described_system(features), RELEASE_KEY)
    return zones.dim_locations(
        zones.clean_zones(lookup, RELEASE_KEY), geometry, RELEASE_KEY
    )


def skipped_releases(
    parsed: DataFrame, decoded: DataFrame, dimension_rows: DataFrame
) -> DataFrame:
    """Return the releases that produced no dimension rows, each with a `reason`."""
    statuses = union_all(
        df.selectExpr("release_id", f"'{part}' AS part", f"{status_expr} AS verdict")
        for df, part, status_expr in (
            (parsed, "lookup", "ifnull(reason, 'accepted')"),
            (decoded, "archive", "ifnull(reason, 'accepted')"),
            (dimension_rows, "pairing", "'accepted'"),
        )
    )
    per_release = (
        statuses.groupBy("release_id")
        .pivot("part", ["lookup", "archive", "pairing"])
        .agg(F.max("verdict"))
    )
    failure_reasons = (
        when(
            ~col(part).eqNullSafe("accepted"),
            concat(lit(f"{part}: "), coalesce(part, lit("missing"))),
        )
        for part in ("lookup", "archive")
    )
    reason = coalesce(*failure_reasons, lit("no zone is in both files")).alias("reason")
    return per_release.filter(isnull("pairing")).select("release_id", reason)


def upsert_releases(
    lake: Lakehouse, csv_files: DataFrame, archives: DataFrame
) -> WriteResult:
    """Upsert releases into the warehouse dimension as if applied in ascending order, and record skipped releases."""
    parsed = zone_csv.parse_zone_csv(csv_files)
    with temporary_scratch(lake.spark):
        decoded = materialize(zone_archives.decode_archives(archives))
        updates = materialize(
            build_released_dimension(
                zone_csv.get_zone_rows(parsed), zone_archives.get_features(decoded)
            )
        )
        write_result, _ = run_concurrently(
            lake.spark,
            lambda: lake.warehouse_dimension.upsert(
                updates, LOCATION_KEY, version="release_id"
            ),
            lambda: lake.store(
                "audit/skipped_releases", skipped_releases(parsed, decoded, updates)
            ),
        )
    return write_result


def load_zone_csv_files(lake: Lakehouse, csv_files: DataFrame) -> DataFrame:
    """Land lookup files in bronze and return their rows. Rejected files are listed in `audit/rejected_zone_files`."""
    parsed = zone_csv.parse_zone_csv(lake.store("bronze/zone_csv_files", csv_files))
    lake.store("audit/rejected_zone_files", zone_csv.get_rejected_files(parsed))
    return zone_csv.get_zone_rows(parsed)


def load_zone_archives(lake: Lakehouse, archives: DataFrame) -> DataFrame:
    """Land archives in bronze, decode them into `silver/zone_features`, and return the features.

    An invalid archive does not fail the load. It produces a single row with a `reason` instead of its features,
    and is recorded in `audit/rejected_zone_archives`.
    """
    bronze_archives = lake.store("bronze/zone_archives", archives)
    decoded = lake.store(
        "silver/zone_features", zone_archives.decode_archives(bronze_archives)
    )
    lake.store(
        "audit/rejected_zone_archives", zone_archives.get_rejected_archives(decoded)
    )
    return zone_archives.get_features(decoded)


def describe_features(features: DataFrame, *id_columns: str) -> DataFrame:
    """Return each feature's attributes, replacing its rings with a ring count, point count and bounding box."""
    rings = col("rings")
    return features.withColumn("bounds", bounds(rings)).select(
        *id_columns,
        "feature_no",
        *SHAPE_ATTRIBUTES_SCHEMA.names,
        ring_count(rings).alias("ring_count"),
        point_count(rings).alias("point_count"),
        "bounds.*",
        "crs_text",
    )


def read_zone_csv_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Land the released lookup files and parse them into typed rows. Any error rejects the entire file."""
    return load_zone_csv_files(
        Lakehouse(spark, out_dir), read_input(spark, data_dir, "zone_csv_files")
    )


def read_zone_archives(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Land the released shapefiles, store their features, and return each feature's attributes, size and bounds."""
    features = load_zone_archives(
        Lakehouse(spark, out_dir), read_input(spark, data_dir, "zone_archives")
    )
    return describe_features(features, "release_id")


def archive_zone_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the centroid of every released polygon in degrees, reprojecting from its archive's CRS.

    The centroid is null if the shape has zero area or the CRS is missing or unsupported.
    """
    features = with_described_system(datasets.read_released_features(spark, data_dir))
    renamed = features.withColumnsRenamed(zones.DIMENSION_COLUMN_RENAMES)
    return polygon_centroids(renamed, "release_id", "feature_no", "location_id")


def upsert_dim_locations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Seed the warehouse dimension with the city's zones, upsert all releases, and return the table.

    Each id keeps only its rows from the latest release that contains it. No history is kept (SCD Type 1).
    """
    lake = Lakehouse(spark, out_dir)
    datasets.seed_table(lake.warehouse_dimension, datasets.dimension, data_dir)
    upsert_releases(
        lake,
        read_input(spark, data_dir, "zone_csv_files"),
        read_input(spark, data_dir, "zone_archives"),
    )
    return lake.warehouse_dimension.read()
