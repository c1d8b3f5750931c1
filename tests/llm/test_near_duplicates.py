"""Tests for near-duplicate grouping, using an all-pairs comparison as the reference."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.texts import make_edge_case_rows, make_random_text, table
from tripmart.llm import queries
from tripmart.llm.chosen_path import ChosenPathForest
from tripmart.llm.circles import find_candidate_groups
from tripmart.llm.components import connected_components, compute_spanning_edges
from tripmart.llm.near_duplicates import (
    BlockConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from tripmart.llm.shingles import shingle_hash_sets, minhash_signature


def _shingles(text):
    words = (text or "").encode().lower().split()
    return (
        {hash(tuple(words[i : i + 5])) for i in range(max(1, len(words) - 4))}
        if words
        else set()
    )


def _expected_groups(rows, percent):
    shingle_sets = [(doc_id, _shingles(text)) for doc_id, text in rows]
    groups = {doc_id: {doc_id} for doc_id, _ in shingle_sets}
    for (a, set_a), (b, set_b) in combinations(
        [row for row in shingle_sets if row[0] is not None and row[1]], 2
    ):
        if b not in groups[a] and (100 + percent) * len(set_a & set_b) >= percent * (
            len(set_a) + len(set_b)
        ):
            groups |= dict.fromkeys(merged := groups[a] | groups[b], merged)
    return Counter(
        (doc_id, len(shingles), min(groups[doc_id]), doc_id == min(groups[doc_id]))
        for doc_id, shingles in shingle_sets
    )


def _apply_random_edits(text, n_edits, rng):
    words = text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.random()}"
    return " ".join(words)


def _make_revision_chain(count):
    """Return a sequence of overlapping texts in which only adjacent texts are near-duplicates."""
    words = make_random_text(3, 200 + 12 * count).split()
    return [" ".join(words[12 * i :][:200]) for i in range(count)]


def _collect_candidate_groups(spark, shingle_sets, percent):
    columns = {
        "row": range(len(shingle_sets)),
        "size": [len(shingles) for shingles in shingle_sets],
        "shingles": [
            np.array(sorted(shingles), np.uint64).tobytes() for shingles in shingle_sets
        ],
    }
    groups = defaultdict(set)
    for row_id, group_id in find_candidate_groups(
        spark.createDataFrame(pa.table(columns)), percent
    ).collect():
        groups[group_id].add(row_id)
    return list(groups.values())


def test_edge_cases_chains_and_threshold_pairs_match_reference(spark):
    words = make_random_text(1, 104).split()
    chain_words = make_random_text(2, 900).split()
    texts = [
        " ".join(words),
        " ".join(words[:89]),
        " ".join(words[16:]),
        "ONE",
        "Twice\n",
        "été",
        "ÉTÉ",
    ]
    chain = [" ".join(chain_words[start : start + 200]) for start in range(0, 600, 12)]
    rows = [
        *make_edge_case_rows(),
        *enumerate(texts, 100),
        *zip(random.Random(0).sample(range(200, 999), 50), chain),
    ]
    grouped_rows = group_near_duplicates(
        table(spark, rows, ["node", "kept", "digest"]), ChosenPathForest(percent=85)
    ).collect()
    assert Counter(map(tuple, grouped_rows)) == _expected_groups(rows, 85)
    assert {
        row.doc_id: row.component_id for row in grouped_rows if row.doc_id in (101, 102)
    } == {101: 100, 102: 102}


@pytest.mark.parametrize("crowd", [0, math.inf])
def test_groups_exceeding_leaf_and_block_size_stay_connected(spark, crowd):
    rng = random.Random(0)
    near_duplicates = [
        _apply_random_edits(make_random_text(1, 150), rng.choice([0, 1, 1, 2, 3]), rng)
        for _ in range(300)
    ]
    templated = [
        f"{make_random_text(2, 100)} {make_random_text(100 + seed, 25)}"
        for seed in range(120)
    ]
    texts = [
        *near_duplicates,
        *templated,
        *(
            _apply_random_edits(text, 1, rng)
            for text in templated[:20] + near_duplicates[:40]
        ),
    ]
    texts += _make_revision_chain(150)
    rng.shuffle(texts)
    forest = ChosenPathForest(percent=85, leaf_size=12, task_size=64)
    grouped_df = group_near_duplicates(
        table(spark, enumerate(texts)), forest, block=BlockConfig(sets=40, crowd=crowd)
    )
    assert Counter(map(tuple, grouped_df.collect())) == _expected_groups(
        list(enumerate(texts)), 85
    )


@pytest.mark.parametrize("percent", [50, 80, 85])
def test_every_similar_pair_shares_a_candidate_group(spark, percent):
    rng = random.Random(percent)
    shingle_sets = [
        {i // 6 * 15 + offset for offset in rng.sample(range(20), rng.randint(12, 20))}
        for i in range(600)
    ]
    candidate_pairs = {
        pair
        for group in _collect_candidate_groups(spark, shingle_sets, percent)
        for pair in combinations(sorted(group), 2)
    }
    margins = {
        (a, b): 100 * len(set_a & set_b) - percent * len(set_a | set_b)
        for (a, set_a), (b, set_b) in combinations(enumerate(shingle_sets), 2)
    }
    assert 0 in margins.values()
    assert {pair for pair, margin in margins.items() if margin >= 0} <= candidate_pairs


def test_templated_pages_and_revisions_produce_small_candidate_groups(spark):
    templated = [
        f"{make_random_text(2, 200)} {make_random_text(100 + seed, 25)}"
        for seed in range(300)
    ]
    texts = [
        *templated,
        *(f"{text} more" for text in templated),
        *_make_revision_chain(300),
    ]
    assert (
        max(
            map(
                len,
                _collect_candidate_groups(
                    spark, list(shingle_hash_sets(pa.array(texts), 5)), 85
                ),
            )
        )
        <= 40
    )


def test_deduplication_keeps_one_row_per_group_and_all_empty_documents(spark):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (2, "A  b"),
        (3, None),
        (4, None),
        (None, "a b"),
        (5, "c"),
    ]
    deduplicated_df = drop_near_duplicates(table(spark, rows, ["kept", "count"]))
    assert deduplicated_df.columns == ["doc_id", "text", "lang", "kept", "count"]
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [1, 3, 4, None, 5]
    )


def test_empty_input_returns_no_groups(spark):
    assert group_near_duplicates(table(spark, [])).collect() == []


def test_minhash_estimates_jaccard_similarity():
    estimates = []
    for seed in range(300):
        words = make_random_text(seed, 204).split()
        shingle_sets = shingle_hash_sets(
            pa.array([" ".join(words), " ".join(words[:174])]), 5
        )
        estimates.append(
            np.equal(
                *(
                    np.frombuffer(minhash_signature(shingles), "<u2")
                    for shingles in shingle_sets
                )
            ).mean()
        )
    assert np.mean(estimates) == pytest.approx(0.85, abs=0.01)
    assert np.std(estimates) == pytest.approx((0.85 * 0.15 / 128) ** 0.5, rel=0.2)


def test_higher_recall_and_lower_threshold_require_more_trees():
    assert (
        ChosenPathForest(85).trees
        < ChosenPathForest(80).trees
        < ChosenPathForest(80, recall=0.999).trees
    )


def test_connected_components_of_chain_and_star_graphs(spark):
    chain = random.Random(0).sample(range(200), 200)
    src, dst = np.array(
        [*zip(chain, chain[1:]), *((900, leaf) for leaf in range(500, 600)), (700, 700)]
    ).T
    expected = dict.fromkeys(range(1, 200), 0) | dict.fromkeys(
        [*range(501, 600), 900], 500
    )
    assert dict(zip(*compute_spanning_edges(src, dst))) == expected
    assert (
        dict(
            connected_components(
                spark.createDataFrame(pa.table({"node": src, "other": dst}))
            ).collect()
        )
        == expected
    )


def test_corpus_matches_reference(spark, corpus_dir, corpus_texts):
    grouped_rows = queries.find_near_duplicates(spark, corpus_dir).collect()
    assert Counter(map(tuple, grouped_rows)) == _expected_groups(
        list(corpus_texts.items()), 85
    )
