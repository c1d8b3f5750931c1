"""Ingestion jobs that read raw published files from a landing directory instead of input tables."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tripmart.months import month_range, parse_months
from tripmart.operators.polygons import with_described_system
from tripmart.plans.full_run import build_all_layers, stored_row_counts
from tripmart.plans.lakehouse import Lakehouse
from tripmart.plans.operational import append_trip_lines
from tripmart.plans.trip_loads import land_trips
from tripmart.plans.zone_releases import load_zone_archives, load_zone_csv_files
from tripmart.sinks.csv_export import export_csv
from tripmart.sources.month_files import list_landed_months, read_month_files
from tripmart.sources.trip_csv import scan_csv_lines
from tripmart.sources.zone_archives import scan_zone_shapes
from tripmart.sources.zone_csv import scan_zone_csv
from tripmart.workspace import resolve_output_folder


def ingest_months(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str | None = None,
    *,
    month_keys: Sequence[str] | None = None,
) -> DataFrame:
    """Ingest the files for the given months (default: all) into bronze and return the rows read back."""
    months = parse_months(month_keys) or list_landed_months(spark, landing_dir)
    lake = Lakehouse(spark, out_dir)
    land_trips(lake, read_month_files(spark, landing_dir, months), months)
    return lake.bronze_trips.read(months)


def run_from_files(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str | None = None,
    *,
    first_month: str | None = None,
    last_month: str | None = None,
    lookup_file: str = "taxi_zone_lookup.csv",
    shapes_file: str = "taxi_zones.zip",
) -> DataFrame:
    """Build every layer from monthly files, a lookup CSV and a zipped shapefile, and return each table's row count."""
    months = month_range(first_month, last_month) or list_landed_months(
        spark, landing_dir
    )
    lake = Lakehouse(spark, out_dir)
    lookup_df = load_zone_csv_files(
        lake, scan_zone_csv(spark, f"{landing_dir}/{lookup_file}")
    )
    features_df = load_zone_archives(
        lake, scan_zone_shapes(spark, f"{landing_dir}/{shapes_file}")
    )
    if lookup_df.isEmpty() or features_df.isEmpty():
        raise ValueError(
            f"A zone file gave no rows; the reason is listed under {lake.root}/audit"
        )

    # Identify features by their position in the file, since the source IDs may be blank or duplicated.
    shapes_df = features_df.drop("objectid").withColumnsRenamed(
        {"feature_no": "objectid", "crs_text": "crs"}
    )
    raw_df = read_month_files(spark, landing_dir, months)
    build_all_layers(
        lake,
        raw_df,
        lookup_df,
        shapes_df,
        months,
        partial(with_described_system, wkt="crs"),
    )
    return stored_row_counts(lake)


def load_csv_files(
    spark: SparkSession, landing_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append a directory of trip CSV files to the lake's source table and return the new rows with their IDs."""
    return append_trip_lines(
        Lakehouse(spark, out_dir), scan_csv_lines(spark, landing_dir)
    )


def export_month_files(
    spark: SparkSession, landing_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export every Parquet file in a directory to CSV under `export/trips` and return the export as read back."""
    return export_csv(
        spark, landing_dir, f"{resolve_output_folder(spark, out_dir)}/export/trips"
    )
