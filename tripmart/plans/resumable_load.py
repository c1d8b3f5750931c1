"""A multi-month warehouse load that can be interrupted at any point and resumed."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_distinct, lit

from tripmart.months import collect_distinct_months, filter_months
from tripmart.operators.merging import encode_binary_key
from tripmart.operators.trips import clean_trips
from tripmart.plans.lakehouse import FACT_KEY, Lakehouse
from tripmart.schemas import DATE, INT, MONTHLY_FACT_SCHEMA, make_schema
from tripmart.sinks.tables import gather_by_month
from tripmart.sources.inputs import read_input
from tripmart.workspace import create_small_dataframe

PUBLISHED_MONTHS_SCHEMA = make_schema(month=DATE, loaded_in_run=INT)


class LoadRun:
    """A single run of the load. Its only state from earlier runs is `ledger`, the checkpoint table of published months.

    Months are written to a staging table hidden from readers, upserted by key and only then checkpointed. An
    interruption therefore leaves each month either complete or pending, and reloading a pending month is idempotent.
    """

    def __init__(self, lake: Lakehouse, raw_df: DataFrame):
        self._lake = lake
        self._raw = raw_df
        self.staging = lake.table("staging/fact_trips", MONTHLY_FACT_SCHEMA)
        self.ledger = lake.table("warehouse/published_months", PUBLISHED_MONTHS_SCHEMA)
        published = dict(self.ledger.read().collect())
        self.number = max(published.values(), default=0) + 1
        self.pending = [
            month
            for month in collect_distinct_months(raw_df, "file_month")
            if month not in published
        ]

    def stage(self, months: Sequence[date]) -> None:
        """Write the given months' cleaned trips to staging, overwriting any data left by an interrupted run."""
        self.staging.replace(
            clean_trips(
                filter_months(self._raw, months, "file_month"), arrange=gather_by_month
            )
        )

    def publish(self, months: Sequence[date]) -> None:
        """Upsert the staged months into the warehouse, truncate the staging table and checkpoint the months."""
        staged_df = self.staging.read()
        self._lake.warehouse_facts.merge(staged_df, FACT_KEY, months)
        self.staging.replace(staged_df.limit(0))
        checkpoint_df = create_small_dataframe(
            self._lake.spark,
            [(month, self.number) for month in months],
            PUBLISHED_MONTHS_SCHEMA,
        )
        self.ledger.append(checkpoint_df)
        self.pending = [month for month in self.pending if month not in months]

    def load(self, months: Sequence[date], months_per_step: int = 12) -> None:
        """Stage and publish pending months in batches. An interruption loses at most one batch of work."""
        months = [month for month in self.pending if month in months]
        for start in range(0, len(months), months_per_step):
            batch = months[start : start + months_per_step]
            self.stage(batch)
            self.publish(batch)


def load_pending_months(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the months that have not yet been published to the warehouse.

    Returns the run number, trip count, distinct key count and revenue for each published month.
    """
    lake = Lakehouse(spark, out_dir)
    run = LoadRun(lake, read_input(spark, data_dir, "raw_trips"))
    run.load(run.pending)
    metrics_df = (
        lake.warehouse_facts.read()
        .groupBy("month")
        .agg(
            count("*").alias("trips"),
            count_distinct(encode_binary_key("trip_key")).alias("distinct_keys"),
            F.sum("total_amount").alias("revenue"),
        )
    )
    measures = (
        coalesce(name, lit(0)).alias(name)
        for name in ("trips", "distinct_keys", "revenue")
    )
    return (
        run.ledger.read()
        .join(metrics_df, "month", "left")
        .select("month", "loaded_in_run", *measures)
    )


def resume_stopped_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    stop_after: int = 3
) -> DataFrame:
    """Simulate a load interrupted with `stop_after` months published and the next one staged, then resume it.

    Returns the result of `load_pending_months`. The final warehouse state matches that of an uninterrupted load.
    """
    lake = Lakehouse(spark, out_dir)
    interrupted_run = LoadRun(lake, read_input(spark, data_dir, "raw_trips"))
    interrupted_run.load(interrupted_run.pending[:stop_after])
    interrupted_run.stage(interrupted_run.pending[:1])
    return load_pending_months(spark, data_dir, lake.root)
