"""Size-balanced sharding that co-locates related documents, using balanced label propagation in Spark SQL.

Identical texts form one node, and nodes that share a distinctive line are connected by edges. Nodes are initially
spread evenly across shards. In each iteration a random half of them is active and may move to the shard that holds most
of their inactive neighbours, so every move reduces the edge cut weight. Moves are accepted in descending order of gain
per byte, as long as every shard stays within the allowed size range.
"""

import heapq
import json
from collections.abc import Iterable
from itertools import accumulate, count

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    crc32,
    explode,
    expr,
    floor,
    from_json,
    lit,
    octet_length,
    pmod,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from tripmart.operators.joins import broadcast_if_small
from tripmart.operators.ordering import number_rows, with_running_aggregates
from tripmart.workspace import (
    materialize_and_clean_up,
    materialize,
    get_shuffle_partitions,
)

ROW_OVERHEAD_BYTES = 8

_MIN_DISTINCTIVE_LINE_BYTES = 60
_BANDS_PER_TASK = 8

# Proposed moves are accepted in buckets. There are this many buckets, or one per pair of shards if that is more.
_NUM_MOVE_BUCKETS = 1 << 15
_MAX_IDLE_ROUNDS = 2


def shard_documents(
    documents: DataFrame, shards: int = 24, slack: float = 0.01
) -> DataFrame:
    """Assign each document to a shard, returning `doc_id`, `size`, `text_crc32`, `shard` and `slot`.

    `slot` is the zero-based row number within the shard. A row's size is its text length in bytes plus
    `ROW_OVERHEAD_BYTES`. No shard exceeds the mean size by more than the fraction `slack`, or by the largest row if
    that is more. Identical texts are co-located, but balance takes priority: a group of duplicates that fits in no
    shard is split.

    Every row is assigned, including duplicate rows and null ids, and null text is treated as empty. Ties between target
    shards go to the highest shard id. The result does not depend on how the input is partitioned.
    """
    return materialize_and_clean_up(
        documents.sparkSession, lambda: _assign_shards(documents, shards, slack)
    )


def propagate_labels(
    nodes: DataFrame,
    edges: DataFrame,
    shards: int,
    slack: float,
    tolerance: float = 0.05,
) -> DataFrame:
    """Reassign the `shard` of nodes `(node, size, shard)` to reduce the cut weight of the edges `(a, b, weight)`.

    No move takes a shard further than the fraction `slack` from the mean size. Propagation stops after two consecutive
    iterations that each add no more than the fraction `tolerance` to the cumulative gain.
    """
    loads = dict.fromkeys(range(shards), 0) | dict(
        nodes.groupBy("shard").sum("size").collect()
    )
    mean_load = sum(loads.values()) / shards
    directed_edges = materialize(
        edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)", "weight")
    )
    labels = broadcast_if_small(
        nodes.join(directed_edges.select("node").distinct(), "node").select(
            "node", "size", "shard"
        )
    )
    total_gain = idle_rounds = 0
    for iteration in count():
        proposals = materialize(
            _propose_moves(directed_edges, labels, iteration).withColumn(
                "lot", _move_bucket_id(shards, iteration)
            )
        )
        buckets = proposals.groupBy("lot", "shard", "target").agg(
            F.sum("size").alias("size"), F.sum("gain").alias("gain")
        )
        if accepted := select_move_buckets(
            buckets.collect(), loads, mean_load * (1 - slack), mean_load * (1 + slack)
        ):
            moves = proposals.filter(
                _is_selected_bucket(col("lot"), [bucket.lot for bucket in accepted])
            ).select("node", "target")
            labels = broadcast_if_small(_apply_moves(labels, moves))
        gain = sum(bucket.gain for bucket in accepted)
        total_gain, idle_rounds = total_gain + gain, (
            idle_rounds + 1 if gain <= tolerance * total_gain else 0
        )
        if idle_rounds == _MAX_IDLE_ROUNDS:
            return _apply_moves(
                nodes, labels.select("node", col("shard").alias("target"))
            )


def bin_pack_large_texts(
    texts: Iterable[Row], shards: int, capacity: float
) -> tuple[list[dict], list[int]]:
    """Greedily assign texts, largest first, to the least loaded shard, placing as many copies at a time as fit.

    Returns the assignments and the load of each shard.
    """
    assignments = []
    load_heap = [(0, shard) for shard in range(shards)]
    for text in sorted(
        texts, key=lambda text: (-text.copies * text.row_size, text.node)
    ):
        num_assigned = 0
        while num_assigned < text.copies:
            load, shard = load_heap[0]
            num_copies = min(
                text.copies - num_assigned,
                max(1, int((capacity - load) // text.row_size)),
            )
            assignments.append(
                {
                    "node": text.node,
                    "skipped": num_assigned,
                    "taken": num_copies,
                    "shard": shard,
                }
            )
            heapq.heapreplace(load_heap, (load + num_copies * text.row_size, shard))
            num_assigned += num_copies
    return assignments, [
        load for load, _ in sorted(load_heap, key=lambda entry: entry[1])
    ]


def select_move_buckets(
    buckets: list[Row], loads: dict[int, int], min_load: float, max_load: float
) -> list[Row]:
    """Greedily select the move buckets that respect the load bounds, highest gain per byte first.

    Updates `loads` in place. Blocked buckets are retried, since accepted moves can free up capacity.
    """
    accepted = []
    pending = sorted(
        buckets, key=lambda bucket: (-bucket.gain / max(bucket.size, 1), bucket.lot)
    )
    while True:
        blocked = []
        for bucket in pending:
            if (
                loads[bucket.shard] - bucket.size >= min_load
                and loads[bucket.target] + bucket.size <= max_load
            ):
                loads[bucket.shard] -= bucket.size
                loads[bucket.target] += bucket.size
                accepted.append(bucket)
            else:
                blocked.append(bucket)
        if len(blocked) == len(pending):
            return accepted
        pending = blocked


def _assign_shards(documents: DataFrame, shards: int, slack: float) -> DataFrame:
    rows = number_rows(
        materialize(_fingerprint_documents(documents)),
        ["text_hash", "size", "lines", "doc_id"],
        "place",
        first=0,
    )
    num_rows, total_size = rows.agg(
        F.count("*"), coalesce(F.sum("size"), lit(0))
    ).first()
    band = floor(
        col("node")
        / max(num_rows, 1)
        * _BANDS_PER_TASK
        * get_shuffle_partitions(rows.sparkSession)
    )

    # A node represents `copies` consecutive rows, and its id is the row number (`place`) of the first.
    texts = rows.groupBy("text_hash", col("size").alias("row_size"), "lines").agg(
        F.min("place").alias("node"),
        F.count("*").alias("copies"),
        F.sum("size").alias("size"),
    )
    nodes = materialize(
        _assign_initial_shards(
            materialize(texts), shards, total_size / shards, slack, band
        )
    )
    assigned = propagate_labels(
        nodes,
        _build_star_edges(nodes.select("node", explode("lines").alias("key"))),
        shards,
        slack,
    )

    node_offsets = with_running_aggregates(
        assigned.select("text_hash", "node", "copies", "shard"),
        ["shard"],
        "node",
        band,
        ["copies"],
    )
    copy_index = col("place") - col("node")
    slot = (coalesce("copies_before", lit(0)) + copy_index).alias("slot")
    matched = rows.join(materialize(node_offsets), "text_hash").filter(
        copy_index.between(0, col("copies") - 1)
    )
    return matched.select("doc_id", "size", "text_crc32", "shard", slot)


def _fingerprint_documents(documents: DataFrame) -> DataFrame:
    """Compute each document's size and hashes. `lines` holds the distinct hashes of lines too long to match by chance."""
    text = coalesce("text", lit(""))
    long_lines = F.filter(
        split(text, "\n"),
        lambda line: octet_length(line) >= _MIN_DISTINCTIVE_LINE_BYTES,
    )
    return documents.select(
        "doc_id",
        (octet_length(text).cast("long") + ROW_OVERHEAD_BYTES).alias("size"),
        crc32(text.cast("binary")).alias("text_crc32"),
        xxhash64(text).alias("text_hash"),
        array_distinct(transform(long_lines, lambda line: xxhash64(line))).alias(
            "lines"
        ),
    )


def _assign_initial_shards(
    texts: DataFrame, shards: int, mean_load: float, slack: float, band: Column
) -> DataFrame:
    """Assign an initial `shard` by bin-packing large texts, then filling the remaining capacity in hash order.

    A text is large if its size exceeds a shard's slack, so fewer than `shards / slack` rows are collected to the driver.
    """
    is_large = col("size") > slack * mean_load
    assignments, loads = bin_pack_large_texts(
        texts.filter(is_large).collect(), shards, mean_load
    )
    assignments_col = from_json(
        lit(json.dumps(assignments)),
        "array<struct<node: long, skipped: long, taken: long, shard: int>>",
    )
    large_texts = texts.join(
        broadcast(texts.sparkSession.tvf.inline(assignments_col)), "node"
    ).withColumns(
        {
            "node": expr("node + skipped"),
            "copies": col("taken"),
            "size": expr("taken * row_size"),
        }
    )
    cumulative_capacity = list(accumulate(max(mean_load - load, 0) for load in loads))
    midpoint = (
        (coalesce("size_before", lit(0)) + col("size") / 2)
        / col("size_overall")
        * cumulative_capacity[-1]
    )
    shard = size(
        F.filter(
            array(*map(lit, cumulative_capacity[:-1])),
            lambda boundary: boundary <= midpoint,
        )
    )
    small_texts = with_running_aggregates(
        texts.filter(~is_large), [], "node", band, ["size"]
    ).withColumn("shard", shard)
    return large_texts.select(*texts.columns, "shard").union(
        small_texts.select(*texts.columns, "shard")
    )


def _build_star_edges(node_keys: DataFrame) -> DataFrame:
    """Connect the nodes sharing a `key` to the one with the lowest id, keeping the edge count linear, not quadratic."""
    hubs = (
        node_keys.groupBy("key")
        .agg(F.min("node").alias("a"), F.count("*").alias("nodes"))
        .filter("nodes > 1")
    )
    spokes = node_keys.join(broadcast_if_small(hubs), "key").filter("node != a")
    return spokes.select("a", col("node").alias("b"), lit(1).alias("weight"))


def _propose_moves(
    directed_edges: DataFrame, labels: DataFrame, iteration: int
) -> DataFrame:
    """Return this iteration's active nodes that benefit from moving, with their `target` shard and guaranteed `gain`."""

    def is_active(node_col: str) -> Column:
        return xxhash64(node_col, lit(iteration)) > 0

    neighbours = labels.select(
        col("node").alias("neighbour"), col("shard").alias("target")
    )
    shard_weights = (
        directed_edges.filter(is_active("node"))
        .join(neighbours, "neighbour")
        .groupBy("node", "target")
        .agg(
            F.sum("weight").alias("pull"),
            F.sum(when(~is_active("neighbour"), col("weight"))).alias("sure_pull"),
        )
    )
    is_current_shard = col("target") == col("shard")
    candidates = (
        shard_weights.join(labels, "node")
        .groupBy("node", "size", "shard")
        .agg(
            F.sum(when(is_current_shard, col("pull")).otherwise(0)).alias("hold"),
            F.max(when(~is_current_shard, struct("sure_pull", "target"))).alias("best"),
        )
    )
    return candidates.selectExpr(
        "node", "size", "shard", "best.target", "best.sure_pull - hold AS gain"
    ).filter("gain > 0")


def _move_bucket_id(shards: int, iteration: int) -> Column:
    buckets_per_pair = max(1, _NUM_MOVE_BUCKETS // shards**2)
    return (col("shard") * shards + col("target")) * buckets_per_pair + pmod(
        F.hash("node", lit(iteration)), buckets_per_pair
    )


def _is_selected_bucket(bucket_col: Column, selected_ids: list[int]) -> Column:
    """Test membership using one binary literal of flags, which plans much faster than thousands of `isin` literals."""
    flags = bytearray(max(selected_ids) + 1)
    for bucket_id in selected_ids:
        flags[bucket_id] = 1
    return substring(lit(bytes(flags)), bucket_col + 1, 1) == lit(b"\x01")


def _apply_moves(nodes: DataFrame, moves: DataFrame) -> DataFrame:
    return (
        nodes.join(moves, "node", "left")
        .withColumn("shard", coalesce("target", "shard"))
        .drop("target")
    )
