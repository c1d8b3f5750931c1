"""Tests for balanced label propagation: balanced shards, contiguous slots and a smaller edge cut."""

import random
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
from pyspark.sql import Row

from tests.llm.texts import make_edge_case_rows, make_random_text, table
from tripmart.llm import queries
from tripmart.llm.sharding import select_move_buckets, propagate_labels, shard_documents


def _assert_balanced_and_contiguous(rows, num_shards, slack):
    mean_size = sum(row.size for row in rows) / num_shards
    assert {row.shard for row in rows} <= set(range(num_shards))
    for shard in range(num_shards):
        shard_rows = [row for row in rows if row.shard == shard]
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        assert abs(sum(row.size for row in shard_rows) - mean_size) <= slack * mean_size


def _expected_sizes_and_checksums(rows):
    return Counter(
        (doc_id, len((text or "").encode()) + 8, zlib.crc32((text or "").encode()))
        for doc_id, text in rows
    )


def test_label_propagation_reduces_edge_cut_within_size_limits(spark):
    rng = random.Random(0)
    node_ids = rng.sample(range(600), 600)
    edges = [
        (node_ids[a], node_ids[b]) for a in range(600) for b in range(a - a % 6, a)
    ]
    edges_df = spark.createDataFrame(pa.table(dict(zip("ab", zip(*edges))))).selectExpr(
        "*", "1 AS weight"
    )
    nodes_df = spark.range(600).selectExpr(
        "id AS node", "10L AS size", "int(id DIV 150) AS shard"
    )
    shard_by_node = {
        row.node: row.shard
        for row in propagate_labels(nodes_df, edges_df, 4, slack=0.02).collect()
    }
    assert len(shard_by_node) == 600 and all(
        147 <= size <= 153 for size in Counter(shard_by_node.values()).values()
    )
    assert sum(shard_by_node[a] != shard_by_node[b] for a, b in edges) < 0.4 * sum(
        a // 150 != b // 150 for a, b in edges
    )


def test_full_shards_can_swap_buckets_without_exceeding_capacity():
    candidate_moves = [
        (0, 1, 5, 9),
        (0, 1, 5, 8),
        (0, 1, 5, 7),
        (1, 0, 5, 1),
        (1, 0, 50, 99),
    ]
    buckets = [
        Row(lot=bucket_id, shard=source, target=target, size=size, gain=gain)
        for bucket_id, (source, target, size, gain) in enumerate(candidate_moves)
    ]
    shard_sizes = {0: 100, 1: 100}
    assert [
        bucket.lot for bucket in select_move_buckets(buckets, shard_sizes, 95, 105)
    ] == [0, 3, 1]
    assert shard_sizes == {0: 95, 1: 105}


def test_shards_stay_balanced_with_edge_case_rows_and_a_skewed_group(spark):
    rows = [
        *make_edge_case_rows(),
        *[(99, make_random_text(0, 300))] * 300,
        *((doc_id, make_random_text(doc_id, 300)) for doc_id in range(100, 700)),
    ]
    assignments = shard_documents(
        table(spark, rows, ["node", "size", "shard", "lines"]), shards=5
    ).collect()
    assert Counter(row[:3] for row in assignments) == _expected_sizes_and_checksums(
        rows
    )
    _assert_balanced_and_contiguous(assignments, 5, 0.01)
    assert len({row.shard for row in assignments if row.doc_id == 99}) == 2


def test_colocates_documents_that_share_a_line(spark):
    def make_text(doc_id):
        return "\n".join(
            [
                make_random_text(doc_id // 2, 15, stem="s"),
                *(make_random_text(100 * doc_id + line, 30) for line in range(20)),
            ]
        )

    assignments = shard_documents(
        table(spark, [(i, make_text(i)) for i in range(200)]), shards=4, slack=0.1
    ).collect()
    _assert_balanced_and_contiguous(assignments, 4, 0.1)
    shard_by_doc_id = {row.doc_id: row.shard for row in assignments}
    assert (
        sum(shard_by_doc_id[i] == shard_by_doc_id[i + 1] for i in range(0, 200, 2))
        >= 80
    )


def test_empty_input_produces_no_shards(spark):
    assert shard_documents(table(spark, [])).collect() == []


def test_corpus_duplicates_are_assigned_to_the_same_shard(
    spark, corpus_dir, corpus_texts
):
    assignments = queries.assign_balanced_shards(spark, corpus_dir).collect()
    assert Counter(row[:3] for row in assignments) == _expected_sizes_and_checksums(
        corpus_texts.items()
    )
    assert {(row.law, row.grown_shard) for row in assignments} == {("bytes", None)}
    _assert_balanced_and_contiguous(assignments, 24, 0.01)
    shards_by_text = defaultdict(list)
    for row in assignments:
        shards_by_text[corpus_texts[row.doc_id]].append(row.shard)
    duplicate_groups = [shards for shards in shards_by_text.values() if len(shards) > 1]
    assert duplicate_groups and all(
        len(set(shards)) == 1 for shards in duplicate_groups
    )
