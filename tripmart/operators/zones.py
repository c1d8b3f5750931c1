"""Clean zone lookups and polygons, and join them into the location dimension.

`carry` lists passthrough columns that identify a delivery, such as a release ID. Each delivery is then cleaned and
joined independently.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, isnan, lit, sequence, struct

from tripmart.functions.geometry import great_circle_miles
from tripmart.operators.joins import broadcast_if_small
from tripmart.operators.polygons import polygon_centroids
from tripmart.schemas import DIM_LOCATIONS_SCHEMA, ZONE_LOOKUP_SCHEMA, ZONES_SCHEMA

ATTRIBUTE_COLUMNS = ("locationid", "borough", "zone", "shape_leng", "shape_area")
PLACE_COLUMNS = ("borough", "zone", "longitude", "latitude")

# Maps source column names to dimension column names.
DIMENSION_COLUMN_RENAMES = {"locationid": "location_id", "shape_leng": "shape_length"}


def all_not_null_sql(columns: Sequence[str]) -> str:
    """Return a SQL predicate that is true when all given columns are non-null."""
    return " AND ".join(f"`{name}` IS NOT NULL" for name in columns)


def drop_null_rows(df: DataFrame) -> DataFrame:
    """Drop rows with a null in any column. Unlike `dropna`, this does not treat NaN as missing."""
    return df.filter(all_not_null_sql(df.columns))


def cast_zone_columns(df: DataFrame) -> DataFrame:
    """Rename and cast zone columns to the dimension schema. A negative ID in a row without nulls fails the job."""
    renamed_df = df.withColumnsRenamed(DIMENSION_COLUMN_RENAMES)
    error_sql = "raise_error('Location ids must not be negative, got ' || location_id)"
    casts = {
        field.name: f"CAST({field.name} AS {field.dataType.simpleString()})"
        for field in DIM_LOCATIONS_SCHEMA
    }
    casts["location_id"] = (
        f"if(location_id < 0 AND {all_not_null_sql(renamed_df.columns)}, {error_sql}, {casts['location_id']})"
    )
    return renamed_df.selectExpr(
        *(f"{casts.get(name, name)} AS {name}" for name in renamed_df.columns)
    )


def clean_zones(lookup_df: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Deduplicate a zone lookup, remove rows with nulls and drop `service_zone`.

    That column is dropped last, so a null in it removes the row, and rows that differ only in it become duplicates.
    """
    non_null_df = drop_null_rows(
        lookup_df.select(*carry, *ZONE_LOOKUP_SCHEMA.names).distinct()
    )
    return cast_zone_columns(non_null_df).drop("service_zone")


def compute_zone_centroids(
    features_df: DataFrame, carry: Sequence[str] = ()
) -> DataFrame:
    """Return each feature's attributes and its centroid in degrees.

    Requires `rings`, a coordinate `system`, and either `feature_no` or a unique `objectid`.
    """
    id_column = "feature_no" if "feature_no" in features_df.columns else "objectid"
    return polygon_centroids(features_df, id_column, *carry, *ATTRIBUTE_COLUMNS).drop(
        id_column
    )


def clean_zone_geometry(features_df: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Return distinct `compute_zone_centroids` rows without nulls. All distinct shapes of an ID are kept."""
    return cast_zone_columns(
        drop_null_rows(compute_zone_centroids(features_df, carry).distinct())
    )


def dim_locations(
    zones_df: DataFrame, geometry_df: DataFrame, carry: Sequence[str] = ()
) -> DataFrame:
    """Join cleaned zones and geometry on exact ID, borough and zone name. Duplicates on either side fan out.

    Zone rows contain only the join key, so their duplicates are counted before the join and restored after it.
    """
    join_keys = [*carry, *ZONES_SCHEMA.names]
    zone_counts_df = zones_df.groupBy(*join_keys).agg(count("*").alias("listings"))
    return (
        geometry_df.join(zone_counts_df, join_keys)
        .withColumn("listing", explode(sequence(lit(1), "listings")))
        .select(*DIM_LOCATIONS_SCHEMA.names, *carry)
    )


def deduplicate_locations(dimension_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Keep the row with the largest area per ID, breaking ties by ascending borough, zone, longitude and latitude.

    `extra_aggs` are additional aggregates computed over all rows of each ID.
    """
    area = col("shape_area")
    sort_key = struct(~isnan(area), -area, *PLACE_COLUMNS)
    agg_df = dimension_df.groupBy("location_id").agg(
        F.min(sort_key).alias("main"), *extra_aggs
    )
    return agg_df.select(
        "location_id", *(f"main.{name}" for name in PLACE_COLUMNS), *agg_df.columns[2:]
    )


def join_pickup_zone(trips_df: DataFrame, dimension_df: DataFrame) -> DataFrame:
    """Add `borough` and `zone` from every dimension row matching the pickup ID. Unmatched trips are dropped."""
    zone_names_df = dimension_df.selectExpr(
        "location_id AS pickup_location_id", "borough", "zone"
    )
    return trips_df.join(zone_names_df, "pickup_location_id")


def build_location_lookup(dimension_df: DataFrame) -> DataFrame:
    """Deduplicate locations and broadcast them if small, since a hot zone can skew the join with trip rows."""
    return broadcast_if_small(deduplicate_locations(dimension_df))


def with_locations(
    trips_df: DataFrame,
    locations_df: DataFrame,
    ends: Sequence[str] = ("pickup", "dropoff"),
) -> DataFrame:
    """Left join the `deduplicate_locations` columns for each of `ends`, prefixed with `pickup_` or `dropoff_`.

    No rows are dropped or duplicated, and the added columns are null for unmatched IDs.
    """
    for end in ends:
        prefixed_df = locations_df.toDF(
            *(f"{end}_{name}" for name in locations_df.columns)
        )
        trips_df = trips_df.join(prefixed_df, f"{end}_location_id", "left")
    return trips_df


def with_straight_miles(trips_df: DataFrame, locations_df: DataFrame) -> DataFrame:
    """Add `straight_miles`, the great-circle distance between the two zone centroids; null if either is unknown."""
    coords = (
        col(f"{end}_{axis}")
        for end in ("pickup", "dropoff")
        for axis in ("longitude", "latitude")
    )
    return with_locations(trips_df, locations_df).select(
        *trips_df.columns, great_circle_miles(*coords).alias("straight_miles")
    )
