"""Parquet tables with three load modes: replace, append and upsert.

Every replace uses dynamic partition overwrite. Spark stages the new files and commits them only after all tasks have
succeeded, so a failed load leaves the existing data readable and a load can read from the table it overwrites. The
commit is one rename per partition and is not transactional, so each table must have only one writer at a time.
"""

import hashlib
import logging
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from tripmart import files
from tripmart.months import Months, filter_months
from tripmart.operators.merging import delete_matching_keys, upsert_by_key
from tripmart.workspace import temporary_scratch

log = logging.getLogger(__name__)

# The hex key dominates the size of a fact row. zstd halves it, while Spark's default codec does not compress it at all.
CODEC = "zstd"

_WRITERS_PER_MONTH = 4


@dataclass(frozen=True)
class WriteResult:
    """Metrics for a completed write. `folder_bytes` maps each modified partition directory to its size."""

    path: str
    row_count: int
    columns: Sequence[str]
    folder_bytes: Mapping[str, int]
    months: Sequence[date] = ()

    @property
    def size_bytes(self) -> int:
        return sum(self.folder_bytes.values())


class _ParquetTable:
    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        order_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = schema.toNullable()
        self.order_by = order_by

    def _conform(self, rows: DataFrame) -> DataFrame:
        """Select, reorder and cast columns to match the table schema. A missing column raises an error."""
        selected_df = rows.selectExpr(*(f"`{name}`" for name in self.schema.names))
        return (
            selected_df
            if selected_df.schema.toNullable() == self.schema
            else selected_df.to(self.schema)
        )

    def _listed(self, rows: DataFrame, columns: Sequence[str]) -> DataFrame:
        if not columns:
            return self._conform(rows)
        if unknown_columns := set(columns) - set(self.schema.names):
            raise ValueError(
                f"{self.path} has no column {', '.join(sorted(unknown_columns))}"
            )
        return rows.select(*columns).to(self.schema)

    def _write(
        self, rows: DataFrame, partition_col: str, mode: str, *metrics: Column
    ) -> dict:
        """Write files, each sorted by `order_by`, and return the metrics observed during the write."""
        observation = Observation()
        observed_df = rows.observe(observation, expr("count(*) AS row_count"), *metrics)
        sorted_df = observed_df.sortWithinPartitions(partition_col, *self.order_by)
        writer = sorted_df.write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(
            self.path, mode=mode, partitionBy=partition_col, compression=CODEC
        )
        return observation.get

    @contextmanager
    def _replacing(self, partition_dirs: Sequence[str]) -> Iterator[None]:
        """Wrap a dynamic overwrite, then truncate the partitions it skipped because they received no rows.

        Skipped partitions are detected by their old files still existing, so newly written rows are never removed.
        """
        old_files = {
            directory: files.find_any_file(self.spark, directory)
            for directory in partition_dirs
        }
        yield
        for directory, old_file in old_files.items():
            was_skipped = (
                files.exists(self.spark, old_file)
                if old_file
                else not files.exists(self.spark, directory)
            )
            if was_skipped:
                _no_rows(self.spark, self.schema).write.parquet(
                    directory, mode="overwrite"
                )

    def _receipt(
        self, row_count: int, partition_dirs: Sequence[str], months: Sequence[date] = ()
    ) -> WriteResult:
        sizes = {
            directory: files.get_dir_size(self.spark, directory)
            for directory in partition_dirs
        }
        result = WriteResult(self.path, row_count, self.schema.names, sizes, months)
        log.info(
            "Wrote %d rows to %s; columns %s; bytes per folder %s",
            row_count,
            self.path,
            result.columns,
            sizes,
        )
        return result


class SnapshotTable(_ParquetTable):
    """A table that is overwritten in full. All rows are stored in the single partition `snapshot=current`."""

    @property
    def folder(self) -> str:
        return f"{self.path}/snapshot=current"

    def exists(self) -> bool:
        """Return whether the table has ever been loaded."""
        return files.exists(self.spark, self.folder)

    def read(self) -> DataFrame:
        """Read the table, or return an empty DataFrame if it has never been loaded."""
        return read_parquet_or_empty(self.spark, self.folder, self.schema)

    def replace(self, rows: DataFrame) -> WriteResult:
        """Overwrite the table with `rows`."""
        with self._replacing([self.folder]):
            row_count = self._write_snapshot(self._conform(rows), "overwrite")
        return self._receipt(row_count, [self.folder])

    def append(self, rows: DataFrame, columns: Sequence[str] = ()) -> WriteResult:
        """Append rows, populating the given columns (all by default). Existing files are not modified."""
        return self._receipt(
            self._write_snapshot(self._listed(rows, columns), "append"), [self.folder]
        )

    def upsert(
        self,
        batch_df: DataFrame,
        keys: Sequence[str],
        *,
        version: str | None = None,
        nulls_match: bool = False,
    ) -> WriteResult:
        """Stage the batch, then merge it using `upsert_by_key`. With no keys, the batch overwrites the table."""
        if not keys or (version is None and not self.exists()):
            return self.replace(batch_df)
        with files.staging_folder(
            self.spark, self.path
        ) as staging_dir, temporary_scratch(self.spark):
            staging_table = SnapshotTable(
                self.spark, f"{staging_dir}/batch", batch_df.schema
            )
            staging_table.replace(batch_df)
            merged_df = upsert_by_key(
                self.read(),
                staging_table.read(),
                keys,
                version=version,
                nulls_match=nulls_match,
            )
            return self.replace(merged_df)

    def _write_snapshot(self, rows: DataFrame, mode: str) -> int:
        if self.order_by:
            rows = rows.repartitionByRange(*self.order_by)
        return self._write(
            rows.selectExpr("*", "'current' AS snapshot"), "snapshot", mode
        )["row_count"]


class MonthPartitionedTable(_ParquetTable):
    """A table partitioned by its `month` column. A load modifies only the affected partitions.

    Keyed loads require all rows with the same key to be in one month, which holds for any key containing a timestamp.
    """

    def folder(self, month: date) -> str:
        return f"{self.path}/month={month.isoformat()}"

    def exists(self) -> bool:
        """Return whether any month has been loaded."""
        return bool(self.months())

    def months(self, month_filter: Months = None) -> list[date]:
        """List the months that have a partition, in ascending order, optionally restricted to `month_filter`."""
        partition_names = (
            name
            for name in files.list_child_names(self.spark, self.path)
            if name.startswith("month=")
        )
        existing_months = [
            date.fromisoformat(name.removeprefix("month=")) for name in partition_names
        ]
        return (
            existing_months
            if month_filter is None
            else sorted(set(existing_months) & set(month_filter))
        )

    def version(self, month: date) -> str:
        """Return a hash of the partition's file names. Each write uses new names, so every load changes the hash."""
        return hashlib.sha256(
            "/".join(files.list_child_names(self.spark, self.folder(month))).encode()
        ).hexdigest()

    def read(self, months: Months = None) -> DataFrame:
        """Read the selected months without listing the files in other partitions."""
        paths = [self.folder(month) for month in self.months(months)]
        if not paths:
            return _no_rows(self.spark, self.schema)
        return self._conform(
            self.spark.read.schema(self.schema)
            .option("basePath", self.path)
            .parquet(*paths)
        )

    def replace(
        self, rows: DataFrame, months: Months = None, *, clustered: bool = False
    ) -> WriteResult:
        """Overwrite the selected months with the matching `rows`. A selected month with no input rows is truncated.

        Set `clustered` if the input is already clustered by month, e.g. when read from another month-partitioned table.
        """
        with self._replacing([self.folder(month) for month in self.months(months)]):
            metrics = self._write_months(
                filter_months(self._conform(rows), months), "overwrite", clustered
            )
        changed_months = self.months(months)
        return self._receipt(
            metrics["row_count"],
            [self.folder(month) for month in changed_months],
            changed_months,
        )

    def append(
        self, rows: DataFrame, columns: Sequence[str] = (), *, clustered: bool = False
    ) -> WriteResult:
        """Append rows, populating `month` and the given columns (all by default). Existing files are not modified."""
        conformed_df = self._listed(
            rows, list(dict.fromkeys([*columns, "month"])) if columns else ()
        )
        metrics = self._write_months(conformed_df, "append", clustered)
        changed_months = sorted(metrics["months"])
        return self._receipt(
            metrics["row_count"],
            [self.folder(month) for month in changed_months],
            changed_months,
        )

    def upsert(
        self,
        batch_df: DataFrame,
        keys: Sequence[str],
        *,
        version: str | None = None,
        nulls_match: bool = False,
        clustered: bool = False,
    ) -> WriteResult:
        """Stage the batch, then merge it using `upsert_by_key`. With no keys, the batch overwrites the table."""
        if not keys:
            return self.replace(batch_df, clustered=clustered)
        with files.staging_folder(self.spark, self.path) as staging_dir:
            staging_table = MonthPartitionedTable(
                self.spark, f"{staging_dir}/batch", batch_df.schema
            )
            staging_table.replace(batch_df, clustered=clustered)
            return self.merge(
                staging_table.read(),
                keys,
                staging_table.months(),
                version=version,
                nulls_match=nulls_match,
            )

    def merge(
        self,
        batch_df: DataFrame,
        keys: Sequence[str],
        months: Sequence[date],
        *,
        version: str | None = None,
        nulls_match: bool = False,
    ) -> WriteResult:
        """Upsert the given months from a batch that is already stored in month partitions and so needs no staging.

        Retained rows are written by the same tasks that select them, avoiding an extra shuffle.
        """
        if version is None and not self.months(months):
            return self.replace(batch_df, months, clustered=True)
        with temporary_scratch(self.spark):
            target_df = self.read(months)
            merged_df = upsert_by_key(
                target_df,
                batch_df,
                keys,
                version=version,
                nulls_match=nulls_match,
                stored=True,
            )
            return self.replace(merged_df, months, clustered=True)

    def delete(
        self, deletes_df: DataFrame, keys: Sequence[str], months: Months = None
    ) -> WriteResult:
        """Delete rows whose key appears in `deletes_df` by rewriting the selected months."""
        with temporary_scratch(self.spark):
            remaining_df = delete_matching_keys(
                self.read(months), deletes_df, keys, stored=True
            )
            return self.replace(remaining_df, months, clustered=True)

    def _write_months(self, rows: DataFrame, mode: str, clustered: bool) -> dict:
        clustered_df = rows if clustered else gather_by_month(rows)
        return self._write(
            clustered_df, "month", mode, expr("collect_set(month) AS months")
        )


class BatchTable(_ParquetTable):
    """A table with one partition per streaming micro-batch. A replayed batch overwrites only its own partition."""

    def read(self, batch_id: str | None = None) -> DataFrame:
        """Read one batch, or all batches if `batch_id` is omitted."""
        return read_parquet_or_empty(
            self.spark,
            f"{self.path}/batch={batch_id}" if batch_id else self.path,
            self.schema,
        )

    def put(self, batch_id: str, rows: DataFrame) -> DataFrame:
        """Overwrite a batch's partition with `rows` and read it back."""
        self._conform(rows).write.parquet(
            f"{self.path}/batch={batch_id}", mode="overwrite"
        )
        return self.read(batch_id)


def read_parquet_or_empty(
    spark: SparkSession, directory: str, schema: StructType
) -> DataFrame:
    """Read a Parquet directory, or return an empty DataFrame if it does not exist."""
    if not files.exists(spark, directory):
        return _no_rows(spark, schema)
    return (
        spark.read.schema(schema)
        .parquet(directory)
        .selectExpr(*(f"`{name}`" for name in schema.names))
    )


def _no_rows(spark: SparkSession, schema: StructType) -> DataFrame:
    null_exprs = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    )
    return spark.range(0, numPartitions=1).selectExpr(*null_exprs)


def gather_by_month(rows: DataFrame) -> DataFrame:
    """Rebalance rows by month so that each task does not write a small file to every partition.

    Each month is salted across a few writer tasks, and adaptive query execution splits large partitions further.
    """
    salted_df = rows.selectExpr(
        "*", f"spark_partition_id() % {_WRITERS_PER_MONTH} AS _writer"
    )
    return salted_df.hint("rebalance", "month", "_writer").drop("_writer")
