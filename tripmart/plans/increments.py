"""Incrementally load new rows from the operational table into a fact table, without waiting for a monthly file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tripmart.functions.times import utc_month
from tripmart.months import collect_distinct_months
from tripmart.operators import trips
from tripmart.operators.joins import broadcast_if_small
from tripmart.operators.merging import row_digest
from tripmart.plans.lakehouse import PICKUP_SORT_COLUMNS, Lakehouse
from tripmart.schemas import (
    BINARY,
    INT,
    LONG,
    MONTHLY_FACT_SCHEMA,
    TRIP_COLUMNS,
    schema_to_dict,
    make_schema,
)
from tripmart.sinks.tables import MonthPartitionedTable
from tripmart.sources.inputs import read_input
from tripmart.workspace import create_small_dataframe, materialize, temporary_scratch

_RUNS_SCHEMA = make_schema(run_no=INT, last_trip_id=LONG)
_PASSTHROUGH_COLUMNS = dict(trip_id=LONG, loaded_in_run=INT, digest=BINARY)


def source_facts(lake: Lakehouse) -> MonthPartitionedTable:
    """Return the fact table for operational trips, which adds `trip_id`, the run number and the source row `digest`."""
    return lake.monthly_table(
        "warehouse/source_facts",
        make_schema(**_PASSTHROUGH_COLUMNS, **schema_to_dict(MONTHLY_FACT_SCHEMA)),
        PICKUP_SORT_COLUMNS,
    )


def append_increment(lake: Lakehouse, source: DataFrame) -> int:
    """Append facts for source rows above the `trip_id` high-water mark and return the number of rows appended.

    Trips are partitioned by pickup month. Identical source rows are deduplicated, even across runs, keeping the lowest
    ID. The run is recorded last; if it fails before then, a retry skips the rows already written as duplicates.
    """
    runs_table = lake.table("warehouse/source_runs", _RUNS_SCHEMA)
    fact_table = source_facts(lake)
    last_run_no, high_water_mark = (
        runs_table.read().agg(F.max("run_no"), F.max("last_trip_id")).first()
    )
    new_df = (
        source
        if high_water_mark is None
        else source.filter(col("trip_id") > high_water_mark)
    )
    if (max_trip_id := new_df.agg(F.max("trip_id")).first()[0]) is None:
        return 0
    run_no = (last_run_no or 0) + 1
    deduped_df = (
        new_df.filter(col("trip_id") <= max_trip_id)
        .groupBy(*TRIP_COLUMNS)
        .agg(F.min("trip_id").alias("trip_id"))
    )
    metadata_columns = {
        "file_month": utc_month("tpep_pickup_datetime"),
        "loaded_in_run": lit(run_no),
        "digest": row_digest(deduped_df.select(*TRIP_COLUMNS).schema),
    }
    with temporary_scratch(lake.spark):
        facts_df = materialize(
            trips.to_facts(
                trips.filter_valid_trips(deduped_df.withColumns(metadata_columns)),
                list(_PASSTHROUGH_COLUMNS),
            )
        )
        existing_digests_df = fact_table.read(collect_distinct_months(facts_df)).select(
            "digest"
        )
        duplicates_df = existing_digests_df.join(
            broadcast_if_small(facts_df.select("digest")), "digest", "left_semi"
        )
        write_result = fact_table.append(
            facts_df.join(broadcast_if_small(duplicates_df), "digest", "left_anti")
        )
    runs_table.append(
        create_small_dataframe(lake.spark, [(run_no, max_trip_id)], _RUNS_SCHEMA)
    )
    return write_result.row_count


def load_new_source_trips(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load unprocessed rows from the operational table and return all facts loaded so far."""
    lake = Lakehouse(spark, out_dir)
    append_increment(lake, read_input(spark, data_dir, "source_trips"))
    return source_facts(lake).read().drop("digest")
