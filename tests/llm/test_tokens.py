"""Tests for encoding, prefix token counts and record files, using the tokenizer library as the reference."""

import struct
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from pyspark.sql.functions import col

from tests.llm.texts import (
    EDGE_CASE_TEXT_STRATEGY,
    encode_text,
    make_edge_case_rows,
    make_random_text,
    table,
)
from tripmart.llm import queries, token_counts, token_records
from tripmart.llm.tokenizing import WordCache, pre_tokenize


@pytest.mark.parametrize("kind", ["byte", "word"])
def test_per_word_encoding_matches_full_text_encoding(request, kind):
    vocabulary, tokenizer = (
        request.getfixturevalue(f"{kind}_{suffix}")
        for suffix in ("vocabulary", "tokenizer")
    )

    @settings(max_examples=300, deadline=None, database=None)
    @given(
        strategies.lists(
            EDGE_CASE_TEXT_STRATEGY | strategies.text(max_size=12),
            min_size=1,
            max_size=4,
        )
    )
    def assert_encodings_match(texts):
        token_ids, offsets = vocabulary.encode(pre_tokenize(pa.array(texts)), 2)
        assert [
            text_token_ids.tolist()
            for text_token_ids in np.split(token_ids, offsets[1:-1])
        ] == [[*encode_text(tokenizer, text), 2] for text in texts]

    assert_encodings_match()


def test_word_cache_eviction_does_not_change_results():
    def get_word_lengths(words):
        return pa.array(
            [[len(word)] for word in words.to_pylist()], pa.list_(pa.int32())
        )

    cache = WordCache(get_word_lengths, limit_bytes=200)
    for seed in range(5):
        text = make_random_text(seed, 100, vocabulary=60)
        assert np.cumsum(cache.expand(pre_tokenize(pa.array([text])))[0]).tolist() == [
            *(index for index, character in enumerate(text) if character == " "),
            len(text),
        ]


def test_prefix_counts_match_encoding_each_prefix(
    spark, byte_vocabulary, byte_tokenizer, corpus_texts
):
    texts = [text for text in corpus_texts.values() if len(text) < 400][:20] + [
        "a" * 300,
        " " * 70 + "x",
        "=" * 200,
    ]

    @settings(max_examples=1500, deadline=None, database=None)
    @given(EDGE_CASE_TEXT_STRATEGY | strategies.text(max_size=12))
    def collect_examples(text):
        texts.append(text)

    collect_examples()
    for doc_id, counts in token_counts.count_prefix_tokens(
        table(spark, enumerate(texts)), byte_vocabulary
    ).collect():
        text = texts[doc_id]
        assert counts == [
            len(encode_text(byte_tokenizer, text[: end + 1]))
            for end in range(len(text))
        ], text


def test_token_budget_helpers_handle_non_monotonic_counts(spark):
    counts_df = spark.sql(
        "SELECT explode(array(array(1, 2, 3, 2, 3, 4), array(3), array())) AS counts"
    )
    result_df = counts_df.select(
        token_counts.total_tokens(counts_df.counts),
        token_counts.tokens_in_prefix(counts_df.counts, 3),
        token_counts.tokens_in_prefix(counts_df.counts, 0),
        token_counts.longest_prefix_within(counts_df.counts, 2),
        token_counts.longest_prefix_within(counts_df.counts, 9),
    )
    assert list(map(tuple, result_df.collect())) == [
        (4, 3, 0, 4, 6),
        (3, 3, 0, 0, 1),
        (0, 0, 0, 0, 0),
    ]


def test_token_counts_handle_edge_case_rows_and_empty_input(
    spark, byte_vocabulary, byte_tokenizer
):
    counts_df = token_counts.count_prefix_tokens(
        table(spark, make_edge_case_rows(), ["prefix_tokens"]), byte_vocabulary
    )
    totals = counts_df.select(
        "doc_id", token_counts.total_tokens(col("prefix_tokens"))
    ).collect()
    assert Counter(map(tuple, totals)) == Counter(
        (i, len(encode_text(byte_tokenizer, text))) for i, text in make_edge_case_rows()
    )
    assert (
        token_counts.count_prefix_tokens(table(spark, []), byte_vocabulary).collect()
        == []
    )


def test_prefix_counts_reject_a_normalizing_vocabulary(spark, word_vocabulary):
    with pytest.raises(ValueError, match="byte-level"):
        token_counts.count_prefix_tokens(table(spark, []), word_vocabulary)


def test_corpus_token_counts_and_truncation_points(
    spark, corpus_dir, corpus_texts, byte_tokenizer
):
    rows = queries.count_tokens(spark, corpus_dir).collect()
    assert len(rows) == len(corpus_texts)
    for row in rows:
        text = corpus_texts[row.doc_id]
        n_tokens = len(encode_text(byte_tokenizer, text))
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (
            len(text.encode()),
            n_tokens,
            n_tokens > 1024,
        )
        if row.over_limit:
            truncated_count, extended_count = (
                len(
                    encode_text(byte_tokenizer, text[: row.fitting_chars + extra_chars])
                )
                for extra_chars in (0, 1)
            )
            assert truncated_count <= 1024 < extended_count


def _parse_record_files(folder):
    """Parse record files sequentially, without using the index or the production reader."""
    for path in sorted(folder.glob("records/*")):
        data, offset = path.read_bytes(), 0
        while offset < len(data):
            (length,) = struct.unpack_from("<Q", data, offset)
            payload = data[offset + 12 : offset + 12 + length]
            for segment, crc_offset in (
                (data[offset : offset + 8], offset + 8),
                (payload, offset + 12 + length),
            ):
                rotated_crc = (
                    struct.unpack_from("<I", data, crc_offset)[0] - 0xA282EAD8
                ) % 2**32
                assert (rotated_crc << 15 | rotated_crc >> 17) % 2**32 == zlib.crc32(
                    segment
                )
            has_id, doc_id, width = struct.unpack_from("<?qB", payload)
            yield doc_id if has_id else None, np.frombuffer(
                payload[10:], f"<u{width}"
            ).tolist()
            offset += length + 16


def test_edge_case_records_round_trip_in_order_and_shuffled(
    spark, tmp_path, byte_vocabulary, byte_tokenizer
):
    output_dir = tmp_path / "with space"
    documents_df = table(
        spark, reversed(make_edge_case_rows()), ["shard", "ids", "start"]
    )
    token_records.write_records(
        documents_df, byte_vocabulary, str(output_dir), 2, shard_bytes=80_000
    )
    sorted_rows = sorted(
        make_edge_case_rows(),
        key=lambda row: (-1 if row[0] is None else row[0], row[1] or ""),
    )
    expected = [
        (doc_id, [*encode_text(byte_tokenizer, text), 2])
        for doc_id, text in sorted_rows
    ]
    assert len(list(output_dir.glob("records/*"))) > 1
    assert list(_parse_record_files(output_dir)) == expected

    ordered_records = token_records.read_records(spark, str(output_dir)).collect()
    assert [
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in ordered_records
    ] == expected
    assert [row.start for row in ordered_records] == list(
        accumulate((len(token_ids) for _, token_ids in expected), initial=0)
    )[:-1]
    shuffled_records = token_records.read_records(
        spark, str(output_dir), shuffle_seed=1
    ).collect()
    assert (
        shuffled_records != ordered_records
        and sorted(shuffled_records, key=lambda row: row.start) == ordered_records
    )
    with pytest.raises(FileExistsError):
        token_records.write_records(documents_df, byte_vocabulary, str(output_dir), 2)


def test_empty_input_produces_no_records(spark, tmp_path, byte_vocabulary):
    token_records.write_records(table(spark, []), byte_vocabulary, str(tmp_path), 2)
    assert token_records.read_records(spark, str(tmp_path)).collect() == []


def test_deserialize_detects_corrupt_records():
    record = token_records.serialize_record(7, np.array([1, 70_000, 2], "<u4"))
    assert token_records.deserialize_record(record)[1].tolist() == [1, 70_000, 2]
    # These records are corrupted on purpose.
    bit_flipped_records = [
        record[:offset] + bytes([record[offset] ^ 1]) + record[offset + 1 :]
        for offset in range(len(record))
    ]
    for corrupt_record in [
        *bit_flipped_records,
        record[:-1],
        record[:5],
        bytes(len(record)),
    ]:
        with pytest.raises(token_records.CorruptRecordError):
            token_records.deserialize_record(corrupt_record)


def test_corpus_round_trip(spark, corpus_dir, corpus_texts, byte_tokenizer):
    expected, start = [], 0
    for doc_id, text in corpus_texts.items():
        token_ids = np.array([*encode_text(byte_tokenizer, text), 2], "<u4")
        expected.append((doc_id, start, len(token_ids), zlib.crc32(token_ids)))
        start += len(token_ids)
    assert (
        sorted(map(tuple, queries.write_token_records(spark, corpus_dir).collect()))
        == expected
    )
