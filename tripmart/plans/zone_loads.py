"""Load the city's zone lookup and polygons into the location dimension."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull

from tripmart.operators import zones
from tripmart.operators.polygons import reproject_polygons
from tripmart.plans import datasets
from tripmart.plans.lakehouse import LOCATION_KEY, Lakehouse
from tripmart.sinks.tables import WriteResult
from tripmart.sources.inputs import read_input
from tripmart.workspace import run_concurrently


def write_clean_zones(lake: Lakehouse, lookup: DataFrame) -> WriteResult:
    """Overwrite the silver zone table with the cleaned lookup."""
    return lake.silver_zones.replace(zones.clean_zones(lookup))


def write_clean_geometry(lake: Lakehouse, features: DataFrame) -> WriteResult:
    """Overwrite the silver geometry table. `features` must have a `system` column identifying the CRS."""
    return lake.silver_geometry.replace(zones.clean_zone_geometry(features))


def load_dimension(
    lake: Lakehouse, lookup: DataFrame, features: DataFrame
) -> list[WriteResult]:
    """Load both zone inputs through silver and gold, then upsert the dimension into the warehouse."""
    silver_results = run_concurrently(
        lake.spark,
        lambda: write_clean_zones(lake, lookup),
        lambda: write_clean_geometry(lake, features),
    )
    gold_result = lake.gold_dimension.replace(
        zones.dim_locations(lake.silver_zones.read(), lake.silver_geometry.read())
    )
    return [
        *silver_results,
        gold_result,
        lake.warehouse_dimension.upsert(lake.gold_dimension.read(), LOCATION_KEY),
    ]


def clean_zones(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the cleaned zone lookup to the silver zone table and return it. Names are not normalized."""
    lake = Lakehouse(spark, out_dir)
    write_clean_zones(lake, read_input(spark, data_dir, "zone_lookup"))
    return lake.silver_zones.read()


def clean_zone_geometry(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the zone polygons' measures and centroids (in degrees) to the silver geometry table and return it."""
    lake = Lakehouse(spark, out_dir)
    write_clean_geometry(lake, datasets.read_city_features(spark, data_dir))
    return lake.silver_geometry.read()


def build_dim_locations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the location dimension from the lookup and polygons, and return the warehouse table.

    Zones spelled differently in the two inputs are dropped by the join; `zone_join_mismatches` lists them.
    """
    lake = Lakehouse(spark, out_dir)
    load_dimension(
        lake,
        read_input(spark, data_dir, "zone_lookup"),
        datasets.read_city_features(spark, data_dir),
    )
    return lake.warehouse_dimension.read()


def reproject_zone_polygons(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Reproject every vertex of the city's polygons to longitude and latitude.

    Features with an unsupported CRS produce no rows and are recorded in `audit/unsupported_features`.
    """
    features = datasets.read_city_features(spark, data_dir)
    unsupported = features.filter(isnull("system")).select(
        "objectid", "locationid", "crs"
    )
    Lakehouse(spark, out_dir).store("audit/unsupported_features", unsupported)
    return reproject_polygons(features, "objectid")
