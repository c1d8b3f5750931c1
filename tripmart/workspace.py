"""Scratch storage that survives executor loss, and other Spark session utilities."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache
from pathlib import Path
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripmart import files

Result = TypeVar("Result")

_MAX_CONCURRENT_JOBS = 8

_scratch_folder_override: ContextVar[str | None] = ContextVar(
    "temporary_scratch", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every machine of the cluster can reach: the session's `spark.checkpoint.dir`.

    Only a session on a single machine may leave it unset; it gets a temporary folder instead.
    """
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    return _get_temp_folder()


@cache
def _get_temp_folder() -> str:
    folder = tempfile.mkdtemp(prefix="tripmart-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return Path(folder).as_uri()


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return a job's output folder: `out_dir` if provided, otherwise a unique path under the shared folder."""
    return (
        out_dir.rstrip("/")
        if out_dir
        else f"{get_shared_folder(spark)}/tripmart-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame, codec: str | None = None) -> DataFrame:
    """Compute `rows` once into a table in the shared folder, which cuts their lineage and survives lost executors.

    `checkpoint()` would do that too, but it hands on the size that was estimated for its input. Through the joins of
    an iteration that estimate multiplies until planning stalls; a written table has its true size.
    """
    return _write_and_read_back(_get_scratch_folder(df.sparkSession), df, codec)


def _write_and_read_back(
    parent_folder: str, df: DataFrame, codec: str | None = None
) -> DataFrame:
    folder = f"{parent_folder}/{uuid.uuid4().hex}"
    df.write.parquet(folder, compression=codec)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def materialize_with_metric(df: DataFrame, metric: Column) -> tuple[DataFrame, float]:
    """Materialize `df` and compute a numeric aggregate in the same pass. A null metric is returned as 0."""
    observation = Observation()
    return (
        materialize(df.observe(observation, metric.alias("value"))),
        observation.get["value"] or 0,
    )


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete tables materialized within this context on exit. Results must be persisted elsewhere before then."""
    with files.staging_folder(spark, _get_scratch_folder(spark)) as folder:
        token = _scratch_folder_override.set(folder)
        try:
            yield
        finally:
            _scratch_folder_override.reset(token)


def materialize_and_clean_up(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `compute` and delete its intermediate scratch tables."""
    outer_scratch_folder = _get_scratch_folder(spark)
    with temporary_scratch(spark):
        return _write_and_read_back(outer_scratch_folder, compute())


def _get_scratch_folder(spark: SparkSession) -> str:
    return (
        _scratch_folder_override.get() or f"{get_shared_folder(spark)}/tripmart-scratch"
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def trigger_garbage_collection(spark: SparkSession) -> None:
    """Free the plans and broadcasts of finished jobs, which Spark cleans up only after a full garbage collection.

    By default, Spark triggers one every 30 minutes. A long series of jobs can fill the heap in the meantime.
    """
    spark._jvm.System.gc()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_for_fanout(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition `df` before a fan-out so that adaptive query execution does not coalesce it into one task."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few metadata rows, using Arrow to avoid starting a Python worker."""
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run independent steps as concurrent Spark jobs and return their results.

    Waits for all steps to finish. If any failed, raises the first exception in submission order.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]
