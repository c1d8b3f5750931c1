"""Data quality checks for zone data: row counts per cleaning stage, join mismatches, and dimension coverage of trips."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, expr, isnull, pandas_udf, when

from tripmart.operators.zones import all_not_null_sql
from tripmart.schemas import ZONES_SCHEMA
from tripmart.workspace import materialize


def zone_stage_counts(df: DataFrame) -> DataFrame:
    """Count the rows remaining after each cleaning stage of a zone lookup or geolocated zones, in a single pass."""
    non_null_count = count_if(expr(all_not_null_sql(df.columns)))
    stage_counts = {
        "input": expr("ifnull(sum(copies), 0)"),
        "deduplicated": F.count("*"),
        "null_checked": non_null_count,
        "output": non_null_count,
    }
    return (
        df.groupBy(*df.columns)
        .agg(F.count("*").alias("copies"))
        .agg(*(count.alias(stage) for stage, count in stage_counts.items()))
        .unpivot([], list(stage_counts), "stage", "row_count")
    )


def find_join_mismatches(zones_df: DataFrame, geometry_df: DataFrame) -> DataFrame:
    """Return the (id, borough, zone) join keys that appear on only one side, with a mismatch reason.

    `no_partner`: the id is missing from the other side. `spelling`: the names differ only in case, surrounding spaces
    or Unicode normalization. `other_name`: the other side has a different borough or zone name for the id.
    """
    lookup_keys_df = zones_df.selectExpr(
        *ZONES_SCHEMA.names, "true AS in_lookup", "false AS in_geometry"
    )
    geometry_keys_df = geometry_df.selectExpr(
        *ZONES_SCHEMA.names, "false AS in_lookup", "true AS in_geometry"
    )
    all_keys_df = materialize(
        lookup_keys_df.unionByName(geometry_keys_df)
        .groupBy(*ZONES_SCHEMA.names)
        .agg(
            bool_or("in_lookup").alias("in_lookup"),
            bool_or("in_geometry").alias("in_geometry"),
        )
        .withColumns({"plain_borough": _plain("borough"), "plain_zone": _plain("zone")})
    )

    unmatched_df = all_keys_df.where("in_lookup != in_geometry")
    for flag, keys in (
        ("id_shared", ["location_id"]),
        ("name_shared", ["location_id", "plain_borough", "plain_zone"]),
    ):
        match_flags_df = all_keys_df.groupBy(*keys).agg(
            expr(f"any(in_lookup) AND any(in_geometry) AS {flag}")
        )
        unmatched_df = unmatched_df.join(match_flags_df, keys)
    return unmatched_df.selectExpr(
        "if(in_lookup, 'lookup', 'geometry') AS side",
        *ZONES_SCHEMA.names,
        "CASE WHEN name_shared THEN 'spelling' WHEN id_shared THEN 'other_name' ELSE 'no_partner' END AS reason",
    )


def id_coverage(facts_df: DataFrame, dimension_df: DataFrame) -> DataFrame:
    """Count fact rows and matching dimension rows for each role (pickup or dropoff) and location id."""
    stack_args = "'pickup', pickup_location_id, 'dropoff', dropoff_location_id"
    trip_locations_df = facts_df.selectExpr(
        f"stack(2, {stack_args}) AS (role, location_id)"
    )
    dimension_counts_df = dimension_df.groupBy("location_id").agg(
        F.count("*").alias("dimension_rows")
    )
    status = (
        when(isnull("location_id"), "null")
        .when(col("dimension_rows") == 0, "missing")
        .when(col("dimension_rows") == 1, "single")
        .otherwise("repeated")
    )
    return (
        trip_locations_df.groupBy("role", "location_id")
        .agg(F.count("*").alias("trips"))
        .join(dimension_counts_df, "location_id", "left")
        .fillna(0, "dimension_rows")
        .select(
            "role", "location_id", "trips", "dimension_rows", status.alias("status")
        )
    )


def _plain(col_name: str) -> Column:
    """Normalize a string column to Unicode NFC, then trim and lowercase it. Spark has no built-in NFC function."""
    return pandas_udf(
        lambda series: series.str.normalize("NFC").str.strip(" ").str.lower(), "string"
    )(col_name)
