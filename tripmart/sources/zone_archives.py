"""Read and decode zipped polygon shapefiles, stored as one `zip_bytes` value per row.

Zip files are not splittable, so work is parallelized per archive. Python only decodes the bytes, following the ESRI
Shapefile Technical Description (1998); attribute casting and all geometry calculations are done in Spark.
"""

import io
import lzma
import struct
import sys
import zipfile
import zlib
from collections.abc import Iterator
from pathlib import PurePosixPath

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, isnotnull, isnull
from pyspark.sql.pandas.types import to_arrow_schema

from tripmart.schemas import (
    INT,
    RINGS_TYPE,
    SHAPE_ATTRIBUTES_SCHEMA,
    STRING,
    schema_to_dict,
    make_schema,
)

# Pickle the decoder by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ATTRIBUTE_NAMES = tuple(SHAPE_ATTRIBUTES_SCHEMA.names)
_NULL_SHAPE_TYPE = 0
_POLYGON_SHAPE_TYPES = (5, 15, 25)
_FEATURES_PER_BATCH = 2048
_CORRUPT_ZIP_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    RuntimeError,
)
_DECODE_ERRORS = (*_CORRUPT_ZIP_ERRORS, struct.error, ValueError, OverflowError)


class _InvalidShapefileError(Exception):
    """Raised when an archive is intact but does not contain a usable shapefile."""


def scan_zone_shapes(spark: SparkSession, path: str) -> DataFrame:
    """Read the `.zip` files under `path` as `(file_path, zip_bytes)` rows."""
    files_df = spark.read.load(
        path, "binaryFile", pathGlobFilter="*.zip", recursiveFileLookup=True
    )
    return files_df.selectExpr("path AS file_path", "content AS zip_bytes")


def decode_archives(archives_df: DataFrame) -> DataFrame:
    """Decode archives into one row per feature, plus one row with a `reason` per rejected archive.

    The archive's identifier columns are preserved. Each feature has a 1-based `feature_no`, its attributes, `rings` in
    the file's units (null for a null shape) and `crs_text`, the content of the `.prj`.
    """
    id_schema = archives_df.drop("zip_bytes").schema
    decoded_schema = make_schema(
        **schema_to_dict(id_schema),
        reason=STRING,
        feature_no=INT,
        **dict.fromkeys(_ATTRIBUTE_NAMES, STRING),
        crs_text=STRING,
        rings=RINGS_TYPE,
    )
    arrow_schema = to_arrow_schema(decoded_schema)
    return archives_df.mapInArrow(
        lambda batches: _decode_batches(batches, arrow_schema), decoded_schema
    ).select(
        *id_schema.names,
        "feature_no",
        *(
            expr(_build_cast_expr(field.name, field.dataType.simpleString()))
            for field in SHAPE_ATTRIBUTES_SCHEMA
        ),
        "rings",
        "crs_text",
        "reason",
    )


def get_features(decoded_df: DataFrame) -> DataFrame:
    """Return the features from accepted archives."""
    return decoded_df.where(isnull("reason")).drop("reason")


def get_rejected_archives(decoded_df: DataFrame) -> DataFrame:
    """Return the rejected archives, each with its `reason`."""
    return decoded_df.where(isnotnull("reason")).drop(
        "feature_no", *_ATTRIBUTE_NAMES, "rings", "crs_text"
    )


def _build_cast_expr(col_name: str, sql_type: str) -> str:
    """Build a `try_cast` expression. Integers are cast via DECIMAL, as some writers store them with decimal places."""
    source_expr = (
        f"try_cast({col_name} AS DECIMAL(38, 15))"
        if sql_type in ("int", "bigint")
        else col_name
    )
    return f"try_cast({source_expr} AS {sql_type}) AS {col_name}"


def _decode_batches(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    rows = []
    for batch in batches:
        for archive in batch.to_pylist():
            zip_bytes = archive.pop("zip_bytes")
            rows += [archive | feature for feature in _decode_archive(zip_bytes)]
            if len(rows) >= _FEATURES_PER_BATCH:
                yield _to_record_batch(rows, schema)
                rows = []
    yield _to_record_batch(rows, schema)


def _to_record_batch(rows: list[dict], schema: pa.Schema) -> pa.RecordBatch:
    """Build an Arrow record batch. Points are converted from NumPy in bulk, without per-point Python objects."""
    shapes = [row.pop("rings", None) for row in rows]
    rings = [ring for shape in shapes for ring in shape or []]
    points = pa.StructArray.from_arrays(
        list(np.concatenate([np.empty((0, 2)), *rings]).T), ["x", "y"]
    )
    rings_array = pa.ListArray.from_arrays(
        np.cumsum([0, *(len(shape or []) for shape in shapes)]),
        pa.ListArray.from_arrays(np.cumsum([0, *map(len, rings)]), points),
        mask=pa.array([shape is None for shape in shapes], pa.bool_()),
    )
    index = schema.get_field_index("rings")
    return pa.RecordBatch.from_pylist(rows, schema).set_column(
        index, schema[index], rings_array.cast(schema[index].type)
    )


def _decode_archive(zip_bytes: bytes | None) -> list[dict]:
    if zip_bytes is None:
        return [{"reason": "no content"}]
    try:
        shp, dbf, prj = _extract_shapefile_members(zip_bytes)
        records = zip(_parse_shapes(shp), _parse_attributes(dbf), strict=True)
        return [
            dict(attributes, rings=rings, feature_no=feature_no, crs_text=prj)
            for feature_no, (rings, attributes) in enumerate(records, start=1)
        ]
    except _InvalidShapefileError as validation_error:
        return [{"reason": str(validation_error)}]
    except _DECODE_ERRORS as error:
        return [{"reason": f"unreadable: {error}"}]


def _extract_shapefile_members(zip_bytes: bytes) -> tuple[bytes, bytes, str | None]:
    """Extract the `.shp`, `.dbf` and `.prj` members regardless of name or path, ignoring macOS `._` metadata files."""
    with zipfile.ZipFile(io.BytesIO(zip_bytes)) as archive:
        names = (
            name
            for name in sorted(archive.namelist())
            if not PurePosixPath(name).name.startswith("._")
        )
        by_suffix = {name[-4:].lower(): name for name in names}
        if missing := [
            suffix for suffix in (".shp", ".dbf") if suffix not in by_suffix
        ]:
            raise _InvalidShapefileError(f"no {' and no '.join(missing)} member")
        prj = (
            archive.read(by_suffix[".prj"]).decode(errors="replace")
            if ".prj" in by_suffix
            else None
        )
        return archive.read(by_suffix[".shp"]), archive.read(by_suffix[".dbf"]), prj


def _parse_shapes(shp: bytes) -> Iterator[list[np.ndarray] | None]:
    """Yield each record's rings as arrays of (x, y) rows, or None for a null shape."""
    if struct.unpack_from("<i", shp, 32)[0] not in _POLYGON_SHAPE_TYPES:
        raise _InvalidShapefileError("not a polygon shapefile")
    offset = 100
    end = 2 * struct.unpack_from(">I", shp, 24)[0]
    while offset < end:
        length = 2 * struct.unpack_from(">I", shp, offset + 4)[0]
        record = memoryview(shp)[offset + 8 : offset + 8 + length]
        offset += 8 + length
        (shape_type,) = struct.unpack_from("<i", record)
        if shape_type == _NULL_SHAPE_TYPE:
            yield None
        elif shape_type in _POLYGON_SHAPE_TYPES:
            ring_count, point_count = struct.unpack_from("<II", record, 36)
            ring_starts = np.frombuffer(record, "<u4", ring_count, 44).tolist()
            points = np.frombuffer(
                record, "<f8", 2 * point_count, 44 + 4 * ring_count
            ).reshape(-1, 2)
            yield [
                points[start:stop]
                for start, stop in zip(ring_starts, [*ring_starts[1:], point_count])
            ]
        else:
            raise _InvalidShapefileError("not a polygon shapefile")


def _parse_attributes(dbf: bytes) -> Iterator[dict]:
    """Yield each record's `_ATTRIBUTE_NAMES` fields as trimmed strings, with None for blank values."""
    record_count, header_size, record_size = struct.unpack_from("<IHH", dbf, 4)
    if not record_size or len(dbf) < header_size + record_count * record_size:
        raise ValueError("the .dbf is cut off")
    spans, start = {}, 1
    for descriptor_offset in range(32, header_size - 32, 32):
        if dbf[descriptor_offset] == ord("\r"):
            break
        padded_name, width = struct.unpack_from("<11s5xB", dbf, descriptor_offset)
        if (
            name := padded_name.split(b"\0")[0].decode("latin-1").strip().lower()
        ) in _ATTRIBUTE_NAMES:
            spans[name] = slice(start, start + width)
        start += width
    for offset in range(
        header_size, header_size + record_count * record_size, record_size
    ):
        record = dbf[offset : offset + record_size]
        yield {
            name: record[span].strip(b" \0").decode(errors="replace") or None
            for name, span in spans.items()
        }
