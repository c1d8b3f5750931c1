"""Helpers for running this package's vectorized code as Arrow UDFs on size-bounded slices of text."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripmart import files
from tripmart.workspace import get_shared_folder

SLICE_BYTES = 4 << 20

Columns = Sequence[pa.Array | np.ndarray | list]


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by the empty string."""
    return coalesce(col("text"), lit("")).alias("text")


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, the two columns that every operator reads."""
    return documents.select(col("doc_id").cast("long"), text_or_empty())


def map_texts(
    documents: DataFrame,
    func: Callable[[pa.Array], Columns],
    schema: str,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Apply `func` to arrays of texts, returning the `keep` columns followed by the computed columns in `schema`.

    The output has one row per input row. A computed column replaces a `keep` column of the same name.
    """
    computed_schema = StructType.fromDDL(schema)
    passthrough_cols = [
        name for name in keep if name.lower() not in computed_schema.names
    ]

    def append_columns(batch: pa.RecordBatch) -> Iterator[Columns]:
        yield [
            *(batch[name] for name in passthrough_cols),
            *func(batch["text"].fill_null("")),
        ]

    input_df = documents.select(*dict.fromkeys([*passthrough_cols, "text"]))
    return map_slices(
        input_df,
        append_columns,
        StructType(
            [*(input_df.schema[name] for name in passthrough_cols), *computed_schema]
        ),
    )


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Apply `func` to each size-bounded slice of `df`, producing any number of rows. Requires a `text` column."""
    return map_batches(
        df,
        lambda batches: (
            out for batch in split_text_batches(batches) for out in func(batch)
        ),
        schema,
    )


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Run `mapInArrow` with a function that yields unnamed columns in `schema` order."""
    spark_schema, arrow_schema = _prepare_arrow_udf(df, schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from (_to_record_batch(out, arrow_schema) for out in func(batches))
        release_memory()

    return df.mapInArrow(apply, spark_schema)


def map_groups(
    df: DataFrame, keys: Sequence[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Run `applyInArrow` with a function that returns unnamed columns. The caller must bound the group size."""
    spark_schema, arrow_schema = _prepare_arrow_udf(df, schema)

    def apply(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches([_to_record_batch(func(group), arrow_schema)])

    return df.groupBy(*keys).applyInArrow(apply, spark_schema)


def split_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices of at most `SLICE_BYTES` of text plus one document."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for start, end in pairwise(
            run_bounds((np.cumsum(sizes) - sizes) // SLICE_BYTES)
        ):
            yield batch.slice(start, end - start)


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the end offset of the last run."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def release_memory() -> None:
    """Release unused memory to the OS from Arrow's memory pool and from the C heap, where NumPy allocates arrays."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        pa.array(column, field.type)
        for column, field in zip(columns, schema, strict=True)
    ]
    # Python workers are reused across tasks, and Arrow's allocator would otherwise retain its peak working set.
    pa.default_memory_pool().release_unused()
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def _prepare_arrow_udf(
    df: DataFrame, schema: str | StructType
) -> tuple[StructType, pa.Schema]:
    _ship_package(df.sparkSession)
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark_schema, to_arrow_schema(spark_schema)


@cache
def _ship_package(spark: SparkSession) -> None:
    """Make the package importable on executors that do not have it installed."""
    package_dir = Path(__file__).parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    path = f"{get_shared_folder(spark)}/tripmart-code/{uuid.uuid4().hex}.zip"
    files.write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)
