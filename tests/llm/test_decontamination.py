"""Tests for benchmark contamination detection, using a brute-force n-gram search as the reference."""

import hashlib
import re
from collections import Counter, defaultdict

import pytest

from tests.llm.texts import make_edge_case_rows, make_random_text, table
from tripmart.llm import queries
from tripmart.llm.decontamination import find_benchmark_passages

_ITEM = make_random_text(1, 14)
_ITEMS = [
    (10, _ITEM),
    (9, _ITEM),
    (9, _ITEM),
    (3, "Été here"),
    (4, "ONE"),
    (5, "..."),
    (6, None),
    (None, "twice"),
    (7, "1 1"),
]


def _words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def _make_reference_matcher(items):
    item_ids_by_ngram = defaultdict(set)
    for item_id, item in items:
        words = _words(item)
        for start in range(max(1, len(words) - 9) if words else 0):
            item_ids_by_ngram[tuple(words[start : start + 10])].add(item_id)
    lengths = {len(ngram) for ngram in item_ids_by_ngram}

    def search(text):
        words = _words(text)
        hit_positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + length])
                ):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        return (
            len(words),
            len(hit_positions),
            tuple(sorted(map(str, matched_ids - {None}))),
        )

    return search


def _make_benchmark_df(spark, items):
    return table(spark, items).withColumnRenamed("doc_id", "item_id")


@pytest.mark.parametrize("automaton_bytes", [1 << 20, 60])
def test_edge_cases_match_reference_with_single_and_multiple_automata(
    spark, automaton_bytes
):
    words = _ITEM.split()
    leaked_texts = [
        _ITEM,
        " ".join(words[:9]),
        "x" + " ".join(words[:10]),
        "-\n".join(words[2:12]).upper(),
        f"one {_ITEM} one",
    ]
    rows = [
        *make_edge_case_rows(),
        *enumerate([*leaked_texts, "someone, été here", "Été; HERE one twice"], 100),
    ]
    documents_df = table(spark, rows, ["passages", "n_hit", "item_ids", "_item_ids"])
    actual = find_benchmark_passages(
        documents_df, _make_benchmark_df(spark, _ITEMS), automaton_bytes=automaton_bytes
    ).collect()
    search = _make_reference_matcher(_ITEMS)
    assert Counter(
        (row.doc_id, row.n_words, row.n_hit, tuple(row.item_ids)) for row in actual
    ) == Counter((doc_id, *search(text)) for doc_id, text in rows)
    assert [
        tuple(passage)
        for row in actual
        if row.doc_id == 104
        for passage in row.passages
    ] == [(0, 16, 0, len(leaked_texts[4]))]


def test_passage_offsets_refer_to_original_text(spark):
    leaked_text = ",  ".join(_ITEM.upper().split())
    text = f"😀 café -- {leaked_text}!\nand ONE."
    (row,) = find_benchmark_passages(
        table(spark, [(1, text)]), _make_benchmark_df(spark, _ITEMS)
    ).collect()
    assert [text[passage.start : passage.end] for passage in row.passages] == [
        leaked_text,
        "ONE",
    ]


def test_empty_tables(spark):
    assert (
        find_benchmark_passages(
            table(spark, []), _make_benchmark_df(spark, _ITEMS)
        ).collect()
        == []
    )
    (row,) = find_benchmark_passages(
        table(spark, [(1, "a b")]), _make_benchmark_df(spark, [])
    ).collect()
    assert tuple(row) == (1, 2, 0, [], [])


def test_corpus_matches_reference(spark, corpus_dir, corpus_texts):
    search = _make_reference_matcher(
        queries.read_table(spark, corpus_dir, "benchmark").collect()
    )
    expected = []
    for doc_id, text in corpus_texts.items():
        n_words, n_hit, item_ids = search(text)
        expected.append(
            (
                doc_id,
                n_words,
                n_hit,
                len(item_ids),
                hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
                n_hit > 0,
            )
        )
    assert (
        sorted(
            row[:6] for row in queries.find_contamination(spark, corpus_dir).collect()
        )
        == expected
    )
    assert any(row[-1] for row in expected)
