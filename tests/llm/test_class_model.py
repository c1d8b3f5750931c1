"""Tests for the class bigram model, using a count-based reference implementation and held-out text."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.texts import make_edge_case_rows, table
from tripmart.llm import queries
from tripmart.llm.class_model import score_texts, train_class_model
from tripmart.llm.word_classes import Clustering

_PARTS_OF_SPEECH = [
    ["the", "a", "this"],
    ["cat", "dog", "fox", "owl"],
    ["sees", "likes", "hears", "finds", "fears"],
]


def _tokens(text):
    return [*(word.decode() for word in (text or "").encode().lower().split()), None]


def _reference_base_score(text, counts, total):
    tokens = _tokens(text)
    score = sum(
        math.log10((counts[token] + 1) / (total + len(counts) + 1)) for token in tokens
    )
    return len(tokens), sum(token in counts for token in tokens), score


def _get_word_classes(model, words):
    return model.clustering.class_of[
        model.lexicon.look_up(pa.array(words, pa.string()))[0]
    ].tolist()


def test_sweep_matches_brute_force_reassignment():
    rng = np.random.default_rng(0)
    word_ids = rng.zipf(1.4, 3000) % 20
    initial_classes = np.append(0, rng.integers(1, 5, 19))

    def count_contexts(word_to_row):
        counts = np.zeros((20, 10))
        np.add.at(
            counts, (word_to_row[word_ids], initial_classes[np.roll(word_ids, -1)]), 1
        )
        np.add.at(
            counts,
            (word_to_row[word_ids], initial_classes[np.roll(word_ids, 1)] + 5),
            1,
        )
        return counts

    def log_likelihood(classes):
        return sum(
            count * math.log(count / row.sum())
            for row in count_contexts(classes)
            for count in row
            if count
        )

    expected = initial_classes.copy()
    for word in range(1, 20):
        expected[word] = max(
            range(1, 5),
            key=lambda candidate: log_likelihood(
                np.where(np.arange(20) == word, candidate, expected)
            ),
        )
    assert (
        Clustering(initial_classes, count_contexts(np.arange(20))).sweep().tolist()
        == expected.tolist()
        != initial_classes.tolist()
    )


def test_classes_separate_parts_of_speech_and_ungrammatical_text_has_higher_perplexity(
    spark,
):
    rng = random.Random(0)
    sentences = [
        " ".join(rng.choice(_PARTS_OF_SPEECH[part]) for part in (0, 1, 2, 0, 1))
        for _ in range(400)
    ]
    model = train_class_model(table(spark, enumerate(sentences)), n_classes=6)
    articles, nouns, verbs = (
        set(_get_word_classes(model, words)) for words in _PARTS_OF_SPEECH
    )
    assert not (articles & nouns or nouns & verbs or verbs & articles)
    scored_df = score_texts(
        table(spark, enumerate(["a fox fears the owl", "owl the fears fox a"])), model
    )
    grammatical_perplexity, shuffled_perplexity = (
        row.perplexity for row in sorted(scored_df.collect())
    )
    assert 10 * grammatical_perplexity < shuffled_perplexity


def test_edge_case_scores_match_reference_for_words_in_and_out_of_lexicon(spark):
    train_rows = make_edge_case_rows()
    rows = [*make_edge_case_rows(), (70, "never seen, ONE twice")]
    model = train_class_model(
        table(spark, train_rows, ["word", "n"]),
        n_classes=4,
        clustered_words=4000,
        listed_words=8000,
    )
    counts = Counter(token for _, text in train_rows for token in _tokens(text))
    assert (model.n_tokens, model.n_types) == (counts.total(), len(counts))
    assert 0 < model.lexicon.n_clustered < len(model.lexicon.words) < len(counts) - 1

    def get_class_sequence(text):
        return [0, *_get_word_classes(model, _tokens(text)[:-1]), 0]

    bigram_counts = Counter(
        pair
        for _, text in train_rows
        for classes in [get_class_sequence(text)]
        for pair in zip(classes, classes[1:])
    )
    class_totals = [
        sum(bigram_counts[class_id, next_class] for next_class in range(4))
        for class_id in range(4)
    ]
    unknown_counts = Counter(
        model.clustering.class_of[1 + model.lexicon.n_clustered :].tolist()
    )
    type_counts = (
        Counter([0, *_get_word_classes(model, [word for word in counts if word])])
        + unknown_counts
    )

    def reference_score(text):
        classes = get_class_sequence(text)
        return sum(
            math.log10(
                (bigram_counts[prev_class, class_id] + 1)
                / (class_totals[prev_class] + len(type_counts))
                * (counts[token] + 1)
                / (class_totals[class_id] + type_counts[class_id])
            )
            for token, prev_class, class_id in zip(_tokens(text), classes, classes[1:])
        )

    scored_rows = score_texts(
        table(spark, rows, ["row", "score", "kept"]),
        model,
        keep=["doc_id", "text", "score"],
    ).collect()
    assert Counter(row[:2] for row in scored_rows) == Counter(rows)
    for row in scored_rows:
        assert row[2:6] == pytest.approx(
            (
                *_reference_base_score(row.text, counts, model.n_tokens),
                reference_score(row.text),
            )
        )


def test_empty_tables(spark):
    model = train_class_model(table(spark, []))
    assert score_texts(table(spark, []), model).collect() == []
    (row,) = score_texts(table(spark, [(1, "a b")]), model).collect()
    assert row[1:4] == (3, 0, 0) and -math.inf < row.score < 0


def test_corpus_base_scores_and_held_out_gain(spark, corpus_dir, corpus_texts):
    held_out_ids = {
        doc_id for doc_id in corpus_texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    counts = Counter(
        token
        for doc_id, text in corpus_texts.items()
        if doc_id not in held_out_ids
        for token in _tokens(text)
    )
    rows = queries.score_with_word_classes(spark, corpus_dir).collect()
    total = counts.total()
    assert len(rows) == len(corpus_texts)
    for row in rows:
        assert (row.held_out, row.train_tokens) == (row.doc_id in held_out_ids, total)
        assert (row.n_tokens, row.n_known, row.base_score) == pytest.approx(
            _reference_base_score(corpus_texts[row.doc_id], counts, total)
        )
    held_out_rows = [row for row in rows if row.held_out]
    assert sum(row.score - row.base_score for row in held_out_rows) > 0.15 * sum(
        row.n_tokens for row in held_out_rows
    )
