"""Tests for nearest-neighbor toxicity scoring: exact search against brute force, and accuracy on held-out labels."""

import zlib
from collections import Counter

import numpy as np
import pytest

from tests.llm.texts import make_edge_case_rows, make_random_text, table
from tripmart.llm import queries
from tripmart.llm.block_max import BlockMaxIndex, Vectors
from tripmart.llm.toxicity import fit_toxicity, score_toxicity
from tripmart.llm.words import lengths_to_offsets

# Made-up words that stand in for insults.
_TOXIC_WORDS = ("grobble", "snarf", "zonk", "blarg")


def _make_random_vectors(rng, count):
    dense = rng.integers(1, 4, (count, 30)) * (rng.random((count, 30)) < 0.08)
    dense[:, 0] = 1
    dense = dense / np.linalg.norm(dense, axis=1, keepdims=True)
    return dense, Vectors(
        np.nonzero(dense)[1],
        dense[dense > 0],
        lengths_to_offsets((dense > 0).sum(axis=1)),
    )


@pytest.mark.parametrize("n_examples", [3, 700])
def test_block_max_search_matches_brute_force_including_ties(n_examples):
    rng = np.random.default_rng(0)
    (dense_examples, sparse_examples), (dense_queries, sparse_queries) = (
        _make_random_vectors(rng, n_examples),
        _make_random_vectors(rng, 200),
    )
    indices, similarities = BlockMaxIndex(sparse_examples, 30, block_size=16).nearest(
        sparse_queries, 7
    )
    similarity_matrix = dense_queries @ dense_examples.T
    assert (
        indices
        == np.argsort(-similarity_matrix.round(10), axis=1, kind="stable")[:, :7]
    ).all()
    assert similarities == pytest.approx(
        np.take_along_axis(similarity_matrix, indices, axis=1)
    )


def _make_labelled_data(spark):
    texts = [
        make_random_text(i, 80)
        + f" {_TOXIC_WORDS[i % 4]}, {_TOXIC_WORDS[i % 3].upper()}!" * (i % 5 == 0)
        for i in range(400)
    ]
    labels_df = spark.range(400).selectExpr(
        "id + 1000 AS doc_id", "int(id % 5 = 0) AS toxic"
    )
    edge_case_labels_df = spark.sql(
        "VALUES (NULL, 1), (0L, 0), (1L, NULL), (50L, 0), (60L, 0), (60L, 0)"
    )
    return table(
        spark, [*enumerate(texts, 1000), *make_edge_case_rows()], ["toxic", "terms"]
    ), labels_df.union(edge_case_labels_df)


def test_scores_edge_case_rows_and_returns_evidence_for_toxic_text(spark):
    model = fit_toxicity(*_make_labelled_data(spark))
    assert sorted(model.space.markers.to_pylist()) == sorted(_TOXIC_WORDS)
    rows = [
        *make_edge_case_rows(),
        (98, f"{make_random_text(7777, 3000)} zonk"),
        (99, f"{make_random_text(7777, 80)} you Zonk"),
    ]
    scored_rows = score_toxicity(
        table(spark, rows, ["score", "nearest"]), model
    ).collect()
    assert Counter(row.doc_id for row in scored_rows) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert all(0 < row.score < 0.1 for row in scored_rows if row.doc_id not in (98, 99))
    assert {row.doc_id for row in scored_rows if row.score > 0.8} == {98, 99}
    (toxic_row,) = (row for row in scored_rows if row.doc_id == 99)
    assert toxic_row.score > 0.9 and toxic_row.markers == ["zonk"]
    assert len(toxic_row.nearest) == 9 and all(
        example.toxic and example.doc_id % 5 == 0 for example in toxic_row.nearest
    )


def _fit_with_extra_toxic_texts(spark, texts):
    documents_df, labels_df = _make_labelled_data(spark)
    extra_df = table(spark, enumerate(texts, 5000), ["toxic", "terms"])
    return fit_toxicity(
        documents_df.union(extra_df),
        labels_df.union(extra_df.selectExpr("doc_id", "1 AS toxic")),
    )


def test_benign_words_in_toxic_near_duplicates_do_not_become_markers(spark):
    long_text = make_random_text(1, 2500, stem="h")
    model = _fit_with_extra_toxic_texts(
        spark,
        [f"{long_text} grobble {make_random_text(i, 3, stem='e')}" for i in range(300)],
    )
    assert sorted(model.space.markers.to_pylist()) == sorted(_TOXIC_WORDS)
    assert set(range(5000, 5300)) <= set(model.example_ids)
    texts = [
        *(f"{make_random_text(7777, 80)} {word}" for word in _TOXIC_WORDS),
        long_text,
    ]
    scored_rows = score_toxicity(table(spark, enumerate(texts)), model).collect()
    assert {row.doc_id for row in scored_rows if row.score >= 0.5} == {0, 1, 2, 3}


def test_every_qualifying_word_is_a_marker(spark):
    # Shuffle the made-up insults in each text so that the texts are not near-duplicates.
    insults = [f"zonk{i}" for i in range(1500)]
    rng = np.random.default_rng(0)
    model = _fit_with_extra_toxic_texts(
        spark, [" ".join(rng.permutation(insults)) for _ in range(12)]
    )
    assert sorted(model.space.markers.to_pylist()) == sorted([*_TOXIC_WORDS, *insults])


def test_fit_respects_max_examples(spark):
    assert (
        40
        < len(fit_toxicity(*_make_labelled_data(spark), max_examples=50).example_ids)
        <= 50
    )


def test_fit_and_score_handle_empty_tables(spark):
    model = fit_toxicity(table(spark, []), _make_labelled_data(spark)[1].limit(0))
    assert score_toxicity(table(spark, []), model).collect() == []
    (row,) = score_toxicity(table(spark, [(1, "zonk")]), model).collect()
    assert row.score < 0.5 and row.nearest == []


def test_held_out_predictions_are_accurate_and_calibrated(spark, busy_city_dir):
    labels_df = queries.read_table(spark, busy_city_dir, "labels")
    rows = (
        queries.rate_toxicity(spark, busy_city_dir).join(labels_df, "doc_id").collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    held_out_rows = [row for row in rows if row.held_out]
    confusion_matrix = Counter((row.toxic, row.predicted) for row in held_out_rows)
    assert (
        confusion_matrix[1, 1]
        >= 0.8 * (confusion_matrix[1, 1] + confusion_matrix[1, 0])
        and confusion_matrix[0, 1] <= 0.01 * confusion_matrix[0, 0]
    )
    assert np.mean([row.score for row in held_out_rows]) == pytest.approx(
        np.mean([row.toxic for row in held_out_rows]), abs=0.02
    )
