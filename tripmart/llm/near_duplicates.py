"""Near-duplicate detection based on the Jaccard similarity of word shingles.

1. Documents with identical shingle sets are deduplicated to the one with the smallest id.
2. Chosen-path trees over MinHash sketches cluster the rest into neighbourhoods, which are supersets of the true groups.
3. Candidate pairs in a neighbourhood are verified on the full shingle sets. Sets are shuffled by block, not per pair.
4. A large neighbourhood that is not a single group is split by its rare shingles, and each part is verified.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    isnotnull,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
    xxhash64,
)

from tripmart.llm.chosen_path import ChosenPathForest, find_candidate_edges
from tripmart.llm.circles import find_candidate_groups
from tripmart.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    compute_spanning_edges,
)
from tripmart.llm.shingles import (
    compute_minhashes,
    shingle_hash_sets,
    find_similar_pairs,
    minhash_signature,
)
from tripmart.llm.tasks import Columns, select_id_and_text, map_batches, map_texts
from tripmart.operators.joins import broadcast_if_small
from tripmart.workspace import (
    materialize_and_clean_up,
    materialize,
    repartition_for_fanout,
)

_TILES_PER_BATCH = 1000


@dataclass(frozen=True)
class BlockConfig:
    """Approximate number of shingle sets and of shingles per block. A task compares at most two blocks at a time.

    A neighbourhood is split if the members outside its largest component fill more than `crowd` blocks. These settings
    affect only the execution plan, not the result.
    """

    sets: int = 512
    shingles: int = 1 << 20
    crowd: float = 4


def group_near_duplicates(
    documents: DataFrame,
    forest: ChosenPathForest = ChosenPathForest(),
    width: int = 5,
    block: BlockConfig = BlockConfig(),
) -> DataFrame:
    """Group near-duplicate documents, returning `doc_id`, `n_shingles`, `component_id` and `kept` for every row.

    Two documents share an edge if the Jaccard similarity of their `width`-word shingle sets is at least
    `forest.percent` percent. `component_id` is the smallest id in the connected component, and the document with that
    id is marked `kept`.

    A text that is null or has no words matches nothing. Rows with the same id are treated as one document, with the
    edges of all their texts. A row with a null id is excluded from matching and is kept, with a null component.
    """
    return materialize_and_clean_up(
        documents.sparkSession,
        lambda: _assign_duplicate_groups(
            select_id_and_text(documents), forest, width, block
        ),
    )


def drop_near_duplicates(
    documents: DataFrame, forest: ChosenPathForest = ChosenPathForest()
) -> DataFrame:
    """Return the documents kept by `group_near_duplicates`, with all their columns and one row per non-null id."""
    grouped = group_near_duplicates(documents, forest).filter(isnotnull("doc_id"))
    duplicate_ids = broadcast_if_small(
        grouped.groupBy("doc_id", "kept").count().filter("NOT kept OR count > 1")
    )
    repeated_id_rows = documents.join(
        duplicate_ids.filter("kept"), "doc_id", "left_semi"
    )
    deduplicated = (
        repeated_id_rows.groupBy("doc_id")
        .agg(F.min(struct(*documents.columns)).alias("row"))
        .select("row.*")
    )
    return (
        documents.join(duplicate_ids, "doc_id", "left_anti")
        .unionByName(deduplicated)
        .select(*documents.columns)
    )


def _assign_duplicate_groups(
    texts: DataFrame, forest: ChosenPathForest, width: int, block: BlockConfig
) -> DataFrame:
    sketches = _compute_sketches(texts, forest, width)
    eligible = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    id_bounds = F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last_id")
    distinct_sets = materialize(
        eligible.groupBy("digest", "roots", "sketch").agg(*id_bounds)
    )
    duplicated_sets = broadcast_if_small(
        distinct_sets.filter("last_id > doc_id").select(
            "digest", col("doc_id").alias("other")
        )
    )
    exact_match_edges = eligible.join(duplicated_sets, "digest").select(
        col("doc_id").alias("node"), "other"
    )

    neighbourhoods = _add_component_roots(
        connected_components(find_candidate_edges(distinct_sets, forest))
    ).toDF("doc_id", "neighbourhood")
    members = _materialize_shingle_sets(
        texts.join(broadcast_if_small(neighbourhoods), "doc_id"), width
    )
    components = connected_components(
        _verify_candidates(members, forest.percent, block).unionByName(
            exact_match_edges
        )
    )

    grouped = sketches.join(components.toDF("doc_id", "component"), "doc_id", "left")
    labelled = grouped.selectExpr(
        "doc_id", "n_shingles", "ifnull(component, doc_id) AS component_id"
    )
    return labelled.withColumn("kept", expr("component_id <=> doc_id"))


def _compute_sketches(
    texts: DataFrame, forest: ChosenPathForest, width: int
) -> DataFrame:
    """Sketch every text in a single pass, storing a few hundred bytes per text instead of its full shingle set."""
    orderings = forest.root_orderings

    def compute_sketch(shingles: np.ndarray) -> tuple:
        roots = compute_minhashes(shingles, orderings).view(np.int64)
        return (
            len(shingles),
            xxhash.xxh3_128_digest(shingles),
            roots,
            minhash_signature(shingles),
        )

    schema = "n_shingles long, digest binary, roots array<long>, sketch binary"
    return materialize(
        map_texts(
            texts,
            lambda batch: list(
                zip(*map(compute_sketch, shingle_hash_sets(batch, width)))
            ),
            schema,
        )
    )


def _materialize_shingle_sets(texts: DataFrame, width: int) -> DataFrame:
    """Materialize the `shingles` of texts assigned to a `neighbourhood`, with the set `size` and a unique `row` id."""

    def shingle_batch(batch: pa.Array) -> Columns:
        return list(
            zip(
                *(
                    (shingles.tobytes(), len(shingles))
                    for shingles in shingle_hash_sets(batch, width)
                )
            )
        )

    shingle_sets = map_texts(
        texts,
        shingle_batch,
        "shingles binary, size long",
        keep=["doc_id", "neighbourhood"],
    )
    return materialize(
        shingle_sets.filter("size > 0").withColumn("row", monotonically_increasing_id())
    )


def _verify_candidates(
    members: DataFrame, percent: int, block: BlockConfig
) -> DataFrame:
    """Return edges that yield the same connected components as an all-pairs comparison within each neighbourhood.

    Every block is first compared with the first block of its neighbourhood. In a large group of near-duplicates this
    connects almost all members, and pairs within that largest component need no further comparison. The remaining
    outliers are then compared with every block. With many outliers that would be quadratic, so such a neighbourhood is
    split into smaller candidate groups, which are verified instead.
    """
    blocked = members.join(
        _count_blocks(members, block, "blocks"), "neighbourhood"
    ).withColumn("block", _block_id("blocks"))
    target_blocks = when(
        expr("block = 0 AND blocks > 1"), expr("sequence(1, blocks - 1)")
    ).otherwise(array("block"))
    edges = _compare_within_tiles(
        blocked.withColumn("block", explode(target_blocks)), ["block"], percent
    )
    large_neighbourhoods = blocked.filter("blocks > 2")
    if large_neighbourhoods.isEmpty():
        return edges

    components = connected_components(edges)
    labelled = large_neighbourhoods.join(
        components.toDF("doc_id", "component"), "doc_id", "left"
    )
    labelled = labelled.withColumn("component", coalesce("component", "doc_id"))
    component_sizes = labelled.groupBy("neighbourhood", "component").count()
    largest_components = component_sizes.groupBy("neighbourhood").agg(
        F.max(struct("count", "component")).component.alias("component")
    )
    outliers = labelled.join(
        broadcast_if_small(largest_components), largest_components.columns, "left_anti"
    ).drop("component")
    outlier_block_counts = _count_blocks(outliers, block, "stray_blocks")
    needs_split = col("stray_blocks") > block.crowd
    edges = _compare_all_block_pairs(
        outliers,
        large_neighbourhoods,
        outlier_block_counts.filter(~needs_split),
        percent,
    ).union(components)
    if outlier_block_counts.filter(needs_split).isEmpty():
        return edges
    candidate_groups = _split_into_candidate_groups(
        labelled.join(
            outlier_block_counts.filter(needs_split), "neighbourhood", "left_semi"
        ),
        percent,
    )
    return edges.union(
        _verify_candidates(candidate_groups, percent, replace(block, crowd=math.inf))
    )


def _split_into_candidate_groups(members: DataFrame, percent: int) -> DataFrame:
    """Regroup members into one neighbourhood per candidate group, skipping groups already within one `component`."""
    memberships = materialize(
        find_candidate_groups(members, percent).join(
            members.select("row", "component"), "row"
        )
    )
    is_unresolved = (F.min("component") < F.max("component")).alias("is_open")
    unresolved_groups = broadcast_if_small(
        memberships.groupBy("circle").agg(is_unresolved).filter("is_open")
    )
    assignments = broadcast_if_small(
        memberships.join(unresolved_groups, "circle").select(
            "row", col("circle").alias("neighbourhood")
        )
    )
    return members.select("row", "doc_id", "shingles", "size").join(assignments, "row")


def _compare_all_block_pairs(
    outliers: DataFrame,
    members: DataFrame,
    outlier_block_counts: DataFrame,
    percent: int,
) -> DataFrame:
    """Compare every outlier block with every member block, for the neighbourhoods in `outlier_block_counts`."""
    outlier_side = outliers.join(outlier_block_counts, "neighbourhood").withColumn(
        "stray_block", _block_id("stray_blocks")
    )
    outlier_side = outlier_side.withColumn(
        "block", expr("explode(sequence(0, blocks - 1))")
    )
    member_side = members.join(outlier_block_counts, "neighbourhood")
    member_side = member_side.withColumn(
        "stray_block", expr("explode(sequence(0, stray_blocks - 1))")
    )
    return _compare_within_tiles(
        outlier_side.unionByName(member_side), ["block", "stray_block"], percent
    )


def _count_blocks(
    members: DataFrame, block: BlockConfig, output_column: str
) -> DataFrame:
    """Count the blocks needed to hold the members of each neighbourhood."""
    fractional_blocks = greatest(
        count("*") / block.sets, F.sum("size") / block.shingles
    )
    return broadcast_if_small(
        members.groupBy("neighbourhood").agg(
            ceil(fractional_blocks).cast("int").alias(output_column)
        )
    )


def _block_id(block_count_column: str) -> Column:
    return pmod(F.hash("row"), block_count_column)


def _compare_within_tiles(
    members: DataFrame, tile_columns: Sequence[str], percent: int
) -> DataFrame:
    """Return verified edges between members with the same neighbourhood and the same values in `tile_columns`."""

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        edges_per_tile = (
            _find_similar_edges(tile_rows, percent)
            for _, tile_rows in groupby(rows, itemgetter(0))
        )
        while edge_batch := list(islice(edges_per_tile, _TILES_PER_BATCH)):
            yield np.concatenate(edge_batch, axis=1)

    tiled = members.select(
        xxhash64("neighbourhood", *tile_columns).alias("tile"), "doc_id", "shingles"
    )
    return materialize(
        map_batches(
            repartition_for_fanout(tiled, "tile").sortWithinPartitions("tile"),
            verify_partition,
            EDGE_SCHEMA,
        )
    )


def _find_similar_edges(
    tile_rows: Iterable[tuple[int, int, bytes]], percent: int
) -> list[np.ndarray]:
    _, doc_ids, shingle_sets = zip(*tile_rows)
    pairs = find_similar_pairs(
        [np.frombuffer(shingles, np.uint64) for shingles in shingle_sets], percent
    )
    return compute_spanning_edges(*np.take(doc_ids, pairs))


def _add_component_roots(components: DataFrame) -> DataFrame:
    """Add a row that maps the root node of each component to itself."""
    return components.unionByName(
        components.select(col("component").alias("node"), "component").distinct()
    )
