"""Candidate generation for a chosen-path similarity join (Christiani, Pagh and Sivertsen, 2018).

Each tree's root buckets all sets by one MinHash token. A node that is still large samples further tokens, the same for
all its members, and buckets them by each. It samples 1 / threshold tokens on average, so a similar pair is expected to
collide in one child while a dissimilar pair soon separates. Leaf nodes compare their sketches pairwise.

The search outputs candidate connectivity rather than all pairs. A cohesive node, whose members are all similar to one
pivot member and which branching would not shrink, is therefore emitted directly as connected.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    substring,
)

from tripmart.llm.components import EDGE_SCHEMA, compute_spanning_edges
from tripmart.llm.shingles import SKETCH_TOKENS, TOKEN_DTYPE
from tripmart.llm.tasks import Columns, map_batches, run_bounds
from tripmart.llm.words import offsets_to_segment_ids, to_utf8_buffer
from tripmart.operators.joins import broadcast_if_small
from tripmart.operators.merging import union_all
from tripmart.workspace import materialize

# Probability that a pair exactly at the threshold has too few matching sketch tokens to become a candidate.
_SKETCH_FALSE_NEGATIVE_RATE = 1e-5
# How many fewer matching tokens the members of a cohesive node may have than a candidate pair requires.
_COHESION_TOLERANCE = 10
_LEVELS_PER_PASS = 3
_SKETCH_BATCH_SIZE = 8192


@dataclass(frozen=True)
class ChosenPathForest:
    """A forest of independent trees, sized to find a pair at the threshold `depth` levels deep with the given `recall`.

    Most pairs land in a leaf directly below the root, where the miss rate is under one in a billion.
    Nodes with at most `leaf_size` members are leaves; nodes with at most `task_size` are processed by a single task.
    """

    percent: int = 80
    recall: float = 0.99
    depth: int = 16
    leaf_size: int = 64
    task_size: int = 4096

    def __post_init__(self) -> None:
        if not 50 <= self.percent < 100:
            raise ValueError("The similarity must be from 50 to 99 percent")

    @property
    def trees(self) -> int:
        """Tree count. A pair collides on a node's primary token with probability `s`, on its optional one `1 - s`."""
        s, survival_prob = self.percent / 100, 1.0
        for _ in range(self.depth):
            survival_prob = 1 - (1 - s * survival_prob) * (1 - (1 - s) * survival_prob)
        return math.ceil(math.log1p(-self.recall) / math.log1p(-s * survival_prob))

    @property
    def root_orderings(self) -> np.ndarray:
        """One 64-bit MinHash permutation per tree, wide enough to separate unrelated sets at the root at any scale."""
        return np.array(
            [xxhash.xxh64_intdigest(b"root", tree) | 1 for tree in range(self.trees)],
            np.uint64,
        )

    @cached_property
    def least_agreement(self) -> int:
        """Minimum number of matching tokens for two sketches to be a candidate pair."""
        similarity, n = self.percent / 100, SKETCH_TOKENS
        cdf = accumulate(
            math.comb(n, k) * similarity**k * (1 - similarity) ** (n - k)
            for k in range(n + 1)
        )
        return sum(prob <= _SKETCH_FALSE_NEGATIVE_RATE for prob in cdf)

    @property
    def knit_agreement(self) -> int:
        """Minimum number of tokens on which every member must match the pivot for a node to be cohesive."""
        return self.least_agreement - _COHESION_TOLERANCE

    def branch(
        self, tokens: np.ndarray, rows: np.ndarray, nodes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Route the given rows of `tokens` to one or two child nodes each. The node id seeds the token sampling."""
        primary = _hash64(nodes)
        has_second = primary // SKETCH_TOKENS % self.percent < 100 - self.percent
        rows = np.append(rows, rows[has_second])
        choices = np.append(primary, _hash64(~primary[has_second]))
        return rows, _hash64(choices + tokens[rows, choices % SKETCH_TOKENS])


def find_candidate_edges(sets: DataFrame, forest: ChosenPathForest) -> DataFrame:
    """Return edges `(node, other)` between document ids that connect every similar pair found by any tree.

    `sets` has one row per distinct set: `digest`, `doc_id`, `sketch`, and `roots` (its first node in each tree).
    """
    root_buckets = sets.select("digest", explode("roots").alias("node"))
    shared_nodes = materialize(
        root_buckets.groupBy("node").count().where("count > 1").select("node")
    )
    collisions = root_buckets.join(shared_nodes, "node", "left_semi")
    members = materialize(
        collisions.join(sets, "digest").select("node", "doc_id", "sketch")
    )
    local_members, cohesive_edges = [], []
    while True:
        node_sizes = members.groupBy("node").agg(
            count("*").alias("size"), F.min("doc_id").alias("pivot")
        )
        oversized_nodes = broadcast_if_small(
            node_sizes.where(col("size") > forest.task_size)
        )
        local_members.append(members.join(oversized_nodes, "node", "left_anti"))
        if oversized_nodes.isEmpty():
            return union_all(
                [
                    _search_subtrees_locally(union_all(local_members), forest),
                    *cohesive_edges,
                ]
            )
        oversized_members = members.join(oversized_nodes, "node")
        non_cohesive = broadcast_if_small(
            _find_non_cohesive_nodes(oversized_members, forest)
        )
        cohesive_edges.append(
            oversized_members.join(non_cohesive, "node", "left_anti").selectExpr(
                "doc_id AS node", "pivot AS other"
            )
        )
        members = materialize(
            _branch_distributed(members.join(non_cohesive, "node", "left_semi"), forest)
        )


def _find_non_cohesive_nodes(members: DataFrame, forest: ChosenPathForest) -> DataFrame:
    """Return the nodes in which at least one member matches the `pivot` on too few tokens."""

    def token_at(sketch_col: str, position: Column) -> Column:
        return substring(
            sketch_col, position * TOKEN_DTYPE.itemsize + 1, TOKEN_DTYPE.itemsize
        )

    pivots = (
        members.where("doc_id = pivot")
        .groupBy("node")
        .agg(F.min("sketch").alias("pivot_sketch"))
    )
    positions = sequence(lit(0), lit(SKETCH_TOKENS - 1))
    n_matches = size(
        F.filter(
            positions, lambda i: token_at("sketch", i) == token_at("pivot_sketch", i)
        )
    )
    outliers = members.join(broadcast_if_small(pivots), "node").where(
        n_matches < forest.knit_agreement
    )
    return outliers.select("node").distinct()


def _branch_distributed(members: DataFrame, forest: ChosenPathForest) -> DataFrame:
    """Route members to descendant nodes. A path depends only on the node and own sketch, so no shuffle is needed."""

    def branch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            rows = np.arange(len(batch))
            nodes = batch["node"].to_numpy().view(np.uint64)
            for _ in range(_LEVELS_PER_PASS):
                rows, nodes = forest.branch(
                    _decode_sketch_tokens(batch["sketch"]), rows, nodes
                )
            yield [
                nodes.view(np.int64),
                batch["doc_id"].take(rows),
                batch["sketch"].take(rows),
            ]

    return map_batches(members, branch_batches, members.schema)


def _search_subtrees_locally(members: DataFrame, forest: ChosenPathForest) -> DataFrame:
    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for start, end in pairwise(
                run_bounds(batch["members"].offsets.to_numpy()[:-1] // forest.task_size)
            ):
                nodes = batch["node"][start:end].to_numpy().view(np.uint64)
                groups = batch["members"][start:end]
                doc_ids, sketches = groups.flatten().flatten()
                pairs = _search(
                    _decode_sketch_tokens(sketches),
                    np.repeat(nodes, groups.value_lengths().to_numpy()),
                    forest,
                )
                yield compute_spanning_edges(
                    *doc_ids.to_numpy()[np.concatenate(list(pairs), axis=1)]
                )

    grouped = members.groupBy("node").agg(
        sort_array(collect_list(struct("doc_id", "sketch"))).alias("members")
    )
    return materialize(
        map_batches(grouped.where(size("members") > 1), search_batches, EDGE_SCHEMA)
    )


def _search(
    tokens: np.ndarray, nodes: np.ndarray, forest: ChosenPathForest
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Traverse the subtrees of all nodes breadth-first and yield candidate pairs of row indices."""

    def count_matches(left_rows: np.ndarray, right_rows: np.ndarray) -> np.ndarray:
        return (tokens[left_rows] == tokens[right_rows]).sum(axis=1, dtype=np.uint8)

    rows = np.arange(len(tokens))
    while rows.size:
        order = np.argsort(nodes, kind="stable")
        rows, nodes = rows[order], nodes[order]
        bounds = run_bounds(nodes)
        node_idx = offsets_to_segment_ids(bounds)
        in_leaf = np.diff(bounds)[node_idx] <= forest.leaf_size

        n_following = np.where(
            in_leaf, bounds[node_idx + 1] - np.arange(len(rows)) - 1, 0
        )
        for offset in range(1, n_following.max() + 1):
            positions = np.flatnonzero(n_following >= offset)
            matched = positions[
                count_matches(rows[positions], rows[positions + offset])
                >= forest.least_agreement
            ]
            yield rows[matched], rows[matched + offset]

        pivots = rows[bounds[node_idx]]
        is_non_cohesive = (
            np.bincount(node_idx, count_matches(rows, pivots) < forest.knit_agreement)[
                node_idx
            ]
            > 0
        )
        yield rows[~in_leaf & ~is_non_cohesive], pivots[~in_leaf & ~is_non_cohesive]
        rows, nodes = forest.branch(
            tokens, rows[~in_leaf & is_non_cohesive], nodes[~in_leaf & is_non_cohesive]
        )


def _decode_sketch_tokens(sketches: pa.Array) -> np.ndarray:
    return to_utf8_buffer(sketches)[0].view(TOKEN_DTYPE).reshape(-1, SKETCH_TOKENS)


def _hash64(values: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each value."""
    return pd.util.hash_array(values + np.uint64(1))
