"""Reading a landing folder as a stream, and running streams from stored progress."""

import threading
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import floor, format_string, greatest, least, lit, xxhash64
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tripmart import files
from tripmart.plans.lakehouse import Lakehouse
from tripmart.workspace import session_settings, temporary_scratch

# State grows with the data, so it belongs on disk and not on the heap. A session's own choice of these wins.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

DEFAULT_DELIVERIES = 3

_session_config_lock = threading.RLock()


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """The Parquet files that land in a folder, as a stream."""
    reader = spark.readStream.schema(schema)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(folder)


def for_each_batch(
    rows: DataFrame, store: Callable[[DataFrame, str], object]
) -> DataStreamWriter:
    """A writer that hands each batch and its id to `store`, and leaves no scratch tables behind.

    A replayed batch has the same id. Since batch numbers start again with a new checkpoint, it names the stream too.
    """
    spark = rows.sparkSession

    def store_batch(batch: DataFrame, batch_no: int) -> None:
        with temporary_scratch(spark):
            store(
                batch,
                f"{spark.sparkContext.getLocalProperty('sql.streaming.queryId')}-{batch_no}",
            )

    return rows.writeStream.foreachBatch(store_batch)


def start_stream(
    lake: Lakehouse, name: str, writer: DataStreamWriter, every: str | None
) -> StreamingQuery:
    """Start a stream from the progress stored under `progress/<name>`.

    It polls at the interval `every`, such as "1 minute". Without one, it works off what has landed and then ends.
    Its state is split into `spark.sql.shuffle.partitions` parts at the first start, and stays so for good.
    """
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    defaults = {
        setting: value
        for setting, value in _STATE_STORE_CONFIG.items()
        if not lake.spark.conf.get(setting, None)
    }
    # A stream copies the session's settings as it starts, so they need to hold for no longer than that.
    with _session_config_lock, session_settings(lake.spark, defaults):
        return writer.option(
            "checkpointLocation", f"{lake.root}/progress/{name}"
        ).start()


def _scattered(_: DataFrame) -> Column:
    """A hash of a row's place in its file, which parts copies and makes many rows late."""
    return xxhash64("_metadata.row_index") / 2.0**64 + 0.5


def replay(
    lake: Lakehouse,
    rows: DataFrame,
    job: Callable[[Lakehouse, DataFrame], StreamingQuery],
    deliveries: int = DEFAULT_DELIVERIES,
    arrival: Callable[[DataFrame], Column] = _scattered,
) -> None:
    """Run a streaming job on those files of a Parquet table that no earlier replay gave it.

    One pass splits the new files into `deliveries`, which then land one by one under `landing/`. The job stops after
    each and restarts from its stored progress for the next. `arrival` places each row between 0 (first) and 1 (last).
    A split counts only once its files are recorded, so a replay may stop at any point and be run again.
    """
    if deliveries < 1:
        raise ValueError("At least one delivery is needed")
    spark = lake.spark
    folder = f"{lake.root}/landing/{job.__name__}"
    records = files.list_child_names(spark, f"{folder}/sources")
    known = {
        path
        for name in records
        for path in files.read_text(spark, f"{folder}/sources/{name}").splitlines()
    }
    if new_files := sorted(set(rows.inputFiles()) - known):
        records.append(name := f"{len(records):06d}")
        new = spark.read.schema(rows.schema).parquet(*map(unquote, new_files))
        delivery = least(
            greatest(floor(arrival(new) * deliveries), lit(0)), lit(deliveries - 1)
        )
        labelled = new.withColumn("delivery", format_string("%06d", delivery))
        labelled.write.parquet(
            f"{folder}/waiting/{name}", mode="overwrite", partitionBy="delivery"
        )
        files.write_bytes(
            spark, f"{folder}/waiting/{name}/_sources", "\n".join(new_files).encode()
        )
        files.move(
            spark, f"{folder}/waiting/{name}/_sources", f"{folder}/sources/{name}"
        )

    def work_off() -> None:
        stream = job(lake, read_parquet_stream(spark, f"{folder}/inbox/*", rows.schema))
        try:
            stream.awaitTermination()
        finally:
            stream.stop()

    parts = (
        (name, part)
        for name in records
        for part in files.list_child_names(spark, f"{folder}/waiting/{name}")
    )
    waiting = [
        (name, part.removeprefix("delivery="))
        for name, part in parts
        if part.startswith("delivery=")
    ]
    for name, number in waiting:
        files.move(
            spark,
            f"{folder}/waiting/{name}/delivery={number}",
            f"{folder}/inbox/{name}-{number}",
        )
        work_off()
    if not waiting:
        work_off()
