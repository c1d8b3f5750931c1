"""Lakehouse table definitions. Tables are stored at `<root>/<layer>/<table>`.

bronze (raw) -> silver (cleaned) -> gold (star schema) -> warehouse (upserted by key) -> report
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tripmart import schemas
from tripmart.operators.reports import MONTHLY_TOTALS_SCHEMA, REPORTS
from tripmart.sinks.tables import BatchTable, MonthPartitionedTable, SnapshotTable
from tripmart.workspace import resolve_output_folder

FACT_KEY = ("trip_key",)
LOCATION_KEY = ("location_id",)
PICKUP_SORT_COLUMNS = ("pickup_datetime",)

_STORED_TOTALS_SCHEMA = schemas.make_schema(
    **schemas.schema_to_dict(MONTHLY_TOTALS_SCHEMA), basis=schemas.STRING
)


class Lakehouse:
    """Catalog of the tables under one root, which defaults to a new directory in the cluster's shared directory."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = resolve_output_folder(spark, root)

        self.bronze_trips = self.monthly_table(
            "bronze/trips", schemas.BRONZE_TRIPS_SCHEMA
        )
        self.bronze_zones = self.table("bronze/zones", schemas.ZONE_LOOKUP_SCHEMA)
        self.bronze_geometry = self.table(
            "bronze/zone_geometry", schemas.ZONE_SHAPES_SCHEMA
        )

        self.silver_trips = self.monthly_table(
            "silver/trips", schemas.MONTHLY_FACT_SCHEMA, PICKUP_SORT_COLUMNS
        )
        self.silver_zones = self.table(
            "silver/zones", schemas.ZONES_SCHEMA, LOCATION_KEY
        )
        self.silver_geometry = self.table(
            "silver/zone_geometry", schemas.DIM_LOCATIONS_SCHEMA, LOCATION_KEY
        )

        self.gold_facts = self.monthly_table(
            "gold/fact_trips", schemas.MONTHLY_FACT_SCHEMA, PICKUP_SORT_COLUMNS
        )
        self.gold_dimension = self.table(
            "gold/dim_locations", schemas.DIM_LOCATIONS_SCHEMA
        )

        self.warehouse_facts = self.monthly_table(
            "warehouse/fact_trips", schemas.MONTHLY_FACT_SCHEMA, PICKUP_SORT_COLUMNS
        )
        self.warehouse_dimension = self.table(
            "warehouse/dim_locations", schemas.DIM_LOCATIONS_SCHEMA, LOCATION_KEY
        )
        self.monthly_totals = self.monthly_table(
            "warehouse/monthly_totals", _STORED_TOTALS_SCHEMA
        )

        self.reports = {
            name: self.table(f"report/{name}", report.schema, report.group_key)
            for name, report in REPORTS.items()
        }

    def table(
        self, name: str, schema: StructType, order_by: Sequence[str] = ()
    ) -> SnapshotTable:
        """Return the snapshot table named `<layer>/<table>`."""
        return SnapshotTable(self.spark, f"{self.root}/{name}", schema, order_by)

    def monthly_table(
        self, name: str, schema: StructType, order_by: Sequence[str] = ()
    ) -> MonthPartitionedTable:
        """Return the table named `<layer>/<table>`, partitioned by month."""
        return MonthPartitionedTable(
            self.spark, f"{self.root}/{name}", schema, order_by
        )

    def batch_table(self, name: str, schema: StructType) -> BatchTable:
        """Return the table named `<layer>/<table>`, with one directory per streaming micro-batch."""
        return BatchTable(self.spark, f"{self.root}/{name}", schema)

    def store(
        self, name: str, df: DataFrame, order_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the table named `<layer>/<table>` with `df` and return the rows read back."""
        table = self.table(name, df.schema, order_by)
        table.replace(df)
        return table.read()

    def create_views(self) -> None:
        """Register current snapshots of the warehouse and report tables as temp views under their table names."""
        for table in (
            self.warehouse_facts,
            self.warehouse_dimension,
            *self.reports.values(),
        ):
            table.read().createOrReplaceTempView(self.name_of(table.path)[1])

    def name_of(self, path: str) -> list[str]:
        """Return the layer and name of the table at `path`."""
        return path.removeprefix(f"{self.root}/").split("/")
