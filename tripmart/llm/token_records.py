"""Store token ids in files of length-delimited, checksummed records, with an offset index for random access.

    <folder>/records/shard-000000.rec   records sorted by ascending doc_id, within and across files
    <folder>/index/                     Parquet, one row per record: its location and token count

    record    uint64 payload length | uint32 masked CRC-32 of the length | payload | uint32 masked CRC-32 of the payload
    payload   bool has an id | int64 doc_id | uint8 bytes per token id, 2 or 4 | the token ids

Numbers are little-endian. Checksums are masked (rotated, then offset by a constant) so that zeroed bytes and data with
embedded checksums are not mistaken for valid records.
"""

import os
import struct
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, xxhash64

from tripmart import files
from tripmart.llm.tasks import (
    SLICE_BYTES,
    Columns,
    select_id_and_text,
    map_batches,
    run_bounds,
    split_text_batches,
)
from tripmart.llm.tokenizing import ID_TYPE, Vocabulary, pre_tokenize
from tripmart.llm.words import lengths_to_offsets
from tripmart.operators.joins import broadcast_if_small
from tripmart.workspace import get_shuffle_partitions

_LENGTH = struct.Struct("<Q")
_CHECKSUM = struct.Struct("<I")
_HEADER = struct.Struct("<?qB")
_MASK_DELTA = 0xA282EAD8

_INDEX_SCHEMA = "doc_id long, shard int, offset long, length long, n_tokens long, tokens_before long"


class CorruptRecordError(ValueError):
    """Raised when a record is truncated or fails checksum validation."""


def write_records(
    documents: DataFrame,
    vocabulary: Vocabulary,
    folder: str,
    eos_id: int,
    shard_bytes: int = 32 << 20,
) -> None:
    """Encode each text, append `eos_id`, and write it as one record to `folder`, which must not contain records yet.

    Each file covers about `shard_bytes` of text. Every row becomes a record, including duplicates; rows with the same
    id are ordered by text, and null ids sort first. Null or empty text is encoded as `eos_id` alone. Files are written
    under a temporary name and renamed when complete, and a retried task writes identical bytes, so the write tolerates
    executor loss. The index is committed last.
    """
    spark = documents.sparkSession
    folder = files.qualify_path(spark, folder)
    if files.exists(spark, f"{folder}/records"):
        raise FileExistsError(f"{folder} already holds records")
    bytes_per_token = (
        2 if max(vocabulary.tokenizer().get_vocab_size(), eos_id + 1) <= 1 << 16 else 4
    )

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        slices = split_text_batches(batches)
        if (first_slice := next(slices, None)) is None:
            return
        shard = TaskContext.get().partitionId()
        tokens_written = 0
        filesystem, path = _resolve_shard_path(folder, shard)
        filesystem.create_dir(os.path.dirname(path))
        temp_path = f"{os.path.dirname(path)}/_unfinished-{uuid.uuid4().hex}"
        with filesystem.open_output_stream(temp_path) as stream:
            for batch in chain([first_slice], slices):
                token_ids, token_offsets = vocabulary.encode(
                    pre_tokenize(batch["text"]), eos_id
                )
                sequences = np.split(
                    token_ids.astype(f"<u{bytes_per_token}"), token_offsets[1:-1]
                )
                records = [
                    serialize_record(*document)
                    for document in zip(batch["doc_id"].to_pylist(), sequences)
                ]
                byte_offsets = stream.tell() + lengths_to_offsets(
                    [len(record) for record in records]
                )
                stream.write(b"".join(records))
                shard_ids = np.full(len(records), shard)
                yield [
                    batch["doc_id"],
                    shard_ids,
                    byte_offsets[:-1],
                    np.diff(byte_offsets),
                    np.diff(token_offsets),
                    tokens_written + token_offsets[:-1],
                ]
                tokens_written += len(token_ids)
        filesystem.move(temp_path, path)

    texts = select_id_and_text(documents)
    total_bytes = texts.agg(F.sum(octet_length("text") + _HEADER.size)).first()[0] or 0
    sorted_texts = texts.repartitionByRange(
        total_bytes // shard_bytes + 1, "doc_id"
    ).sortWithinPartitions("doc_id", "text")
    map_batches(sorted_texts, write_shard, _INDEX_SCHEMA).write.parquet(
        f"{folder}/index"
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index and add `start`, the number of tokens in all preceding records.

    The unpartitioned window only processes one row per shard file.
    """
    index = spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index")
    shard_totals = index.groupBy("shard").agg(F.sum("n_tokens").alias("tokens"))
    shard_start = F.sum("tokens").over(Window.orderBy("shard")) - col("tokens")
    shard_offsets = broadcast_if_small(
        shard_totals.select("shard", shard_start.alias("shard_start"))
    )
    start = (col("shard_start") + col("tokens_before")).alias("start")
    return index.join(shard_offsets, "shard").select(
        "doc_id", "shard", "offset", "length", "n_tokens", start
    )


def read_records(
    spark: SparkSession, folder: str, shuffle_seed: int | None = None
) -> DataFrame:
    """Read `doc_id`, `start` and `ids` for all records, in file order or shuffled deterministically by `shuffle_seed`.

    Only the index is sorted. Each record is then read at its offset, and a corrupt one raises `CorruptRecordError`.
    """
    folder = files.qualify_path(spark, folder)

    def fetch_records(entries: list[dict]) -> Iterator[tuple[int | None, np.ndarray]]:
        for shard, shard_entries in groupby(entries, itemgetter("shard")):
            filesystem, path = _resolve_shard_path(folder, shard)
            with filesystem.open_input_file(path) as file:
                yield from (
                    deserialize_record(file.read_at(entry["length"], entry["offset"]))
                    for entry in shard_entries
                )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            slice_offsets = run_bounds(
                np.cumsum(batch["length"].to_numpy()) // SLICE_BYTES
            )
            for entries in map(batch.slice, slice_offsets[:-1], np.diff(slice_offsets)):
                doc_ids, sequences = zip(*fetch_records(entries.to_pylist()))
                yield [
                    doc_ids,
                    entries["start"],
                    [token_ids.astype(ID_TYPE).tobytes() for token_ids in sequences],
                ]

    sort_keys = (
        ["start"]
        if shuffle_seed is None
        else [xxhash64("start", lit(shuffle_seed)), "start"]
    )
    index = read_index(spark, folder).repartitionByRange(
        get_shuffle_partitions(spark), *sort_keys
    )
    return map_batches(
        index.sortWithinPartitions(*sort_keys),
        read_partition,
        "doc_id long, start long, ids binary",
    )


def serialize_record(doc_id: int | None, token_ids: np.ndarray) -> bytes:
    """Serialize a document id and its token ids as one length-delimited, checksummed record."""
    payload = (
        _HEADER.pack(doc_id is not None, doc_id or 0, token_ids.itemsize)
        + token_ids.tobytes()
    )
    length = _LENGTH.pack(len(payload))
    return b"".join(
        [length, _masked_checksum(length), payload, _masked_checksum(payload)]
    )


def deserialize_record(record: bytes) -> tuple[int | None, np.ndarray]:
    """Validate a record produced by `serialize_record` and return its document id and token ids."""
    payload_start = _LENGTH.size + _CHECKSUM.size
    length = record[: _LENGTH.size]
    payload = record[payload_start : -_CHECKSUM.size]
    if record[_LENGTH.size : payload_start] != _masked_checksum(
        length
    ) or length != _LENGTH.pack(len(payload)):
        raise CorruptRecordError("A record's length is damaged")
    if record[-_CHECKSUM.size :] != _masked_checksum(payload):
        raise CorruptRecordError("A record's payload is damaged")
    has_id, doc_id, bytes_per_token = _HEADER.unpack_from(payload)
    return doc_id if has_id else None, np.frombuffer(
        payload, f"<u{bytes_per_token}", offset=_HEADER.size
    )


def _masked_checksum(data: bytes) -> bytes:
    checksum = zlib.crc32(data)
    return _CHECKSUM.pack(
        ((checksum >> 15 | checksum << 17) + _MASK_DELTA) & 0xFFFFFFFF
    )


def _resolve_shard_path(folder: str, shard: int) -> tuple[fs.FileSystem, str]:
    """Return the Arrow filesystem and path of a shard file, given the folder's Hadoop-style URI."""
    uri = f"{folder}/records/shard-{shard:06d}.rec"
    if urlsplit(uri).scheme == "file":
        return fs.LocalFileSystem(), uri.removeprefix("file:")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
