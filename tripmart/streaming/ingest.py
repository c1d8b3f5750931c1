"""Streaming ingestion of monthly trip files, corrections and CSV lines.

A duplicate can arrive any time after the original, and late trips must never be dropped. These streams therefore set
no watermark, and the state store retains a digest of every distinct row that can become a fact.
"""

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf, pmod, row_number, xxhash64
from pyspark.sql.streaming import StreamingQuery

from tripmart import schemas
from tripmart.operators import trips
from tripmart.operators.merging import encode_binary_key, row_digest
from tripmart.operators.positions import (
    POSITION_COLUMNS,
    filter_by_positions,
    with_row_position,
)
from tripmart.plans.corrections import upserted_issues
from tripmart.plans.lakehouse import FACT_KEY, Lakehouse
from tripmart.schemas import (
    BINARY,
    DOUBLE,
    INT,
    LONG,
    STRING,
    schema_to_dict,
    make_schema,
)
from tripmart.sinks.tables import CODEC, BatchTable, read_parquet_or_empty
from tripmart.sources import trip_csv
from tripmart.streaming.runner import for_each_batch, start_stream
from tripmart.workspace import materialize

STREAMED_FACTS_TABLE = "stream/fact_trips"

_CORRECTIONS_SCHEMA = make_schema(
    **schema_to_dict(schemas.MONTHLY_FACT_SCHEMA), issue_no=INT, digest=BINARY
)
_CSV_TRIPS_SCHEMA = make_schema(
    file_path=STRING, line_no=LONG, **schema_to_dict(schemas.OPERATIONAL_TRIP_SCHEMA)
)
_FILE_TOTALS_SCHEMA = make_schema(
    file_path=STRING,
    line_count=LONG,
    loaded_rows=LONG,
    rows_without_total=LONG,
    revenue=DOUBLE,
)


def deduplicate_stream(feed: DataFrame) -> DataFrame:
    """Add a row `digest` column and deduplicate the stream on it. Only the digest is kept in the state store.

    Streaming deduplication has no map-side aggregation, so a heavily duplicated row would skew a single task. Each task
    therefore drops its local duplicates before the shuffle, passing only the digests through Python.
    """

    @pandas_udf("boolean")
    def is_duplicate(digests: pd.Series) -> pd.Series:
        return digests.duplicated()

    hashed_df = feed.withColumn("digest", row_digest(feed.schema))
    return hashed_df.where(~is_duplicate.asNondeterministic()("digest")).dropDuplicates(
        ["digest"]
    )


def deduplicate_valid_trips(
    feed: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Validate, deduplicate and cast a stream of raw trips. Invalid rows never reach the state store."""
    valid_df = feed.selectExpr(
        "file_month", *extra_columns, *schemas.TRIP_COLUMNS
    ).where(trips.passes(*trips.VALIDATED_COLUMNS))
    return trips.cast_trip_columns(deduplicate_stream(valid_df))


def build_fact_stream(feed: DataFrame) -> DataFrame:
    """Transform a stream of raw trips into facts. This is the streaming equivalent of `clean_trips`."""
    return trips.to_facts(deduplicate_valid_trips(feed))


def append_facts(
    lake: Lakehouse, feed: DataFrame, every: str | None = None, files_per_month: int = 2
) -> StreamingQuery:
    """Clean a stream of raw trips and append the facts, exactly once, to `stream/fact_trips`.

    A batch writes at most `files_per_month` files per month partition, one task each. Increase it for large batches.
    """
    salt = pmod(xxhash64("digest"), files_per_month)
    facts_df = trips.to_facts(
        deduplicate_valid_trips(feed).repartition("file_month", salt)
    )
    writer = facts_df.writeStream.format("parquet").partitionBy("month")
    return start_stream(
        lake,
        "append_facts",
        writer.option("path", f"{lake.root}/{STREAMED_FACTS_TABLE}"),
        every,
    )


def read_streamed_facts(lake: Lakehouse) -> DataFrame:
    """Read the facts from all batches committed by `append_facts`."""
    return read_parquet_or_empty(
        lake.spark, f"{lake.root}/{STREAMED_FACTS_TABLE}", schemas.MONTHLY_FACT_SCHEMA
    )


def apply_corrections(lake: Lakehouse, batch_df: DataFrame) -> None:
    """Merge reissued facts into the warehouse, keeping all rows from each key's highest `issue_no` so far.

    Corrections are stored with their `issue_no` in `stream/corrections`, which no other load modifies. Batch upserts
    record their issues too, so an issue can span batches or arrive out of order. Only keys in this batch are compared.
    Rows are identified by their raw `digest`, so the merge is idempotent across batch replays and checkpoint resets.
    """
    corrections_table = lake.monthly_table("stream/corrections", _CORRECTIONS_SCHEMA)
    incoming_df = materialize(batch_df, CODEC)
    if months := corrections_table.append(incoming_df, clustered=True).months:
        corrections_df = corrections_table.read(months)
        history_df = with_row_position(corrections_df).unionByName(
            upserted_issues(lake).read(months), allowMissingColumns=True
        )
        lake.warehouse_facts.merge(
            filter_by_positions(
                corrections_df,
                _find_latest_correction_positions(history_df, incoming_df),
            ),
            FACT_KEY,
            months,
        )


def _find_latest_correction_positions(
    history_df: DataFrame, incoming_df: DataFrame
) -> DataFrame:
    """Return the row positions of the distinct corrections in each incoming key's latest issue.

    All steps share a single shuffle by key.
    """
    join_key = encode_binary_key("trip_key").alias("key")
    candidates_df = history_df.select(
        join_key, "issue_no", "digest", *POSITION_COLUMNS
    ).join(incoming_df.select(join_key), "key", "left_semi")
    with_max_issue_df = candidates_df.withColumn(
        "latest", F.max("issue_no").over(Window.partitionBy("key"))
    )
    latest_df = with_max_issue_df.where(
        "digest IS NOT NULL AND (issue_no < latest) IS NOT TRUE"
    )
    duplicate_rank = row_number().over(
        Window.partitionBy("key", "digest").orderBy(*POSITION_COLUMNS)
    )
    return latest_df.withColumn("copy_no", duplicate_rank).where("copy_no = 1")


def upsert_corrections(
    lake: Lakehouse, feed: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert a stream of reissued raw trips into the warehouse fact table."""
    corrections_df = trips.to_facts(
        deduplicate_valid_trips(feed, ["issue_no"]), ["issue_no", "digest"]
    )
    writer = for_each_batch(
        corrections_df, lambda batch_df, _: apply_corrections(lake, batch_df)
    )
    return start_stream(lake, "upsert_corrections", writer, every)


def csv_trips_table(lake: Lakehouse) -> BatchTable:
    """Return the table of typed trips parsed from accepted CSV lines."""
    return lake.batch_table("stream/csv_trips", _CSV_TRIPS_SCHEMA)


def read_file_ledger(lake: Lakehouse) -> DataFrame:
    """Return cumulative ingestion metrics for each CSV file."""
    aggregations = (F.sum(name).alias(name) for name in _FILE_TOTALS_SCHEMA.names[1:])
    return (
        _file_totals_table(lake)
        .read()
        .groupBy("file_path", trip_csv.is_accepted_file().alias("accepted"))
        .agg(*aggregations)
    )


def land_csv_lines(
    lake: Lakehouse, feed: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Parse a stream of CSV lines into `csv_trips_table` exactly once, recording per-file metrics for each batch."""

    def write_batch(lines_df: DataFrame, batch_id: str) -> None:
        parsed_df = csv_trips_table(lake).put(
            batch_id, trip_csv.parse_trip_lines(lines_df)
        )
        trip_metrics_df = parsed_df.selectExpr(
            "file_path",
            "0",
            "1",
            "int(total_amount IS NULL)",
            "ifnull(total_amount, 0F)",
        )
        metrics_df = (
            lines_df.selectExpr("file_path", "1", "0", "0", "0F")
            .union(trip_metrics_df)
            .toDF(*_FILE_TOTALS_SCHEMA.names)
        )
        aggregations = (
            F.sum(name).alias(name) for name in _FILE_TOTALS_SCHEMA.names[1:]
        )
        _file_totals_table(lake).put(
            batch_id, metrics_df.groupBy("file_path").agg(*aggregations)
        )

    return start_stream(
        lake, "land_csv_lines", for_each_batch(feed, write_batch), every
    )


def _file_totals_table(lake: Lakehouse) -> BatchTable:
    return lake.batch_table("stream/csv_ledger", _FILE_TOTALS_SCHEMA)
