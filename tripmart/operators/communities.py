"""Modularity-based community detection on a weighted graph, based on the Louvain method (Blondel et al., 2008).

The algorithm alternates between moving nodes and merging whole communities until neither improves modularity. Each
step applies many moves in parallel, and two rules guarantee that modularity still increases:

* Within a step, a community is either a source or a destination of moves, as determined by its highest-gain move.
  Edges between two moving nodes or communities can then only add to the gain.
* Moves that share a source or destination reduce each other's gain. Each is penalized for the moves ranked above it,
  and is applied only if its net gain is still positive.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lit, max_by, try_divide

from tripmart.workspace import materialize, materialize_with_metric


def find_communities(
    edges: DataFrame, start: DataFrame | None = None, tolerance: float = 1e-4
) -> DataFrame:
    """Return `(node, community)` assignments that no single move or merge improves by more than `tolerance`.

    Edges `(source, target, weight)` are treated as undirected and must not include self-loops. By default, each node
    starts in its own community. If `start` is given, its `(node, label)` rows define the initial communities, and all
    remaining nodes share one more. Final modularity is never lower than that of the initial assignment. Each community
    is identified by its smallest node ID.
    """
    symmetric_edges = edges.selectExpr(
        "stack(2, source, target, target, source) AS (node, neighbour)", "weight"
    )
    adjacency, total_weight = materialize_with_metric(symmetric_edges, F.sum("weight"))
    adjacency = adjacency.withColumn("weight", try_divide("weight", lit(total_weight)))
    nodes = adjacency.groupBy("node").agg(F.sum("weight").alias("degree"))
    membership = _build_membership(
        nodes.withColumn("label", col("node"))
        if start is None
        else nodes.join(start, "node", "left")
    )

    move_levels = ["node", "community"]
    stalled_steps = 0
    while stalled_steps < len(move_levels):
        best_moves = _find_best_moves(adjacency, membership, move_levels[0])
        candidates, candidate_count = materialize_with_metric(
            best_moves.filter(col("gain") > tolerance), count("*")
        )
        if candidate_count:
            membership = _apply_moves(
                membership, _select_compatible_moves(candidates), move_levels[0]
            )
            stalled_steps = 0
        else:
            move_levels = move_levels[::-1]
            stalled_steps = stalled_steps + 1
    return membership.select("node", "community")


def _build_membership(nodes: DataFrame) -> DataFrame:
    """Group nodes into communities by `label` and materialize the result. `volume` is the community's total degree."""
    label_window = Window.partitionBy("label")
    community_id = F.min("node").over(label_window)
    volume = F.sum("degree").over(label_window)
    return materialize(
        nodes.select(
            "node", "degree", community_id.alias("community"), volume.alias("volume")
        )
    )


def _find_best_moves(
    adjacency: DataFrame, membership: DataFrame, move_level: str
) -> DataFrame:
    """Return the best destination (`other`) and its modularity `gain` for each node or community.

    A null `other` means forming a separate community. Destinations are scored by `pull`: the edge weight to that
    community minus the weight expected under the null model.
    """
    is_node_level = move_level == "node"
    sources = membership.selectExpr(
        "*",
        f"{move_level} AS mover",
        f"{'degree' if is_node_level else 'volume'} AS mass",
    )
    neighbours = membership.selectExpr(
        "node AS neighbour", "community AS other", "volume AS other_volume"
    )
    current_score_sql = (
        "sum(if(other = community, tie, 0)) - mass * (volume - mass)"
        if is_node_level
        else "0D"
    )
    return (
        adjacency.join(sources, "node")
        .join(neighbours, "neighbour")
        .groupBy("mover", "mass", "community", "volume", "other", "other_volume")
        .agg(F.sum("weight").alias("tie"))
        .groupBy("mover", "mass", "community", "volume")
        .agg(
            expr(f"{current_score_sql} AS home_pull"),
            expr(
                "max(struct(tie - mass * other_volume AS pull, other)) FILTER (WHERE other != community) AS best"
            ),
        )
        .withColumn("other", expr("if(best.pull > 0, best.other, NULL)"))
        .selectExpr(
            "mover",
            "mass",
            "community",
            "other",
            "2 * (greatest(best.pull, 0) - home_pull) AS gain",
        )
    )


def _select_compatible_moves(candidates: DataFrame) -> DataFrame:
    """Select the candidate moves that can be applied in parallel. The highest-gain move is always included."""
    roles = (
        candidates.selectExpr(
            "stack(2, community, true, other, false) AS (party, gives)",
            "struct(gain, mover) AS rank",
        )
        .groupBy("party")
        .agg(max_by("gives", "rank").alias("gives"))
    )

    def preceding_mass(partition_col: str) -> Column:
        gain_window = Window.partitionBy(partition_col).orderBy(
            desc("gain"), desc("mover")
        )
        return F.sum("mass").over(gain_window) - col("mass")

    return (
        candidates.join(roles, expr("party = community AND NOT gives"), "left_anti")
        .join(roles, expr("party = other AND gives"), "left_anti")
        .withColumn(
            "crowding",
            2 * col("mass") * (preceding_mass("community") + preceding_mass("other")),
        )
        .filter("gain > crowding")
    )


def _apply_moves(membership: DataFrame, moves: DataFrame, move_level: str) -> DataFrame:
    """Apply `moves` to the membership. A node with a null destination forms a new community with a unique label."""
    joined = membership.join(
        moves.selectExpr(f"mover AS {move_level}", "other", "true AS moves"),
        move_level,
        "left",
    )
    label_sql = (
        "struct(if(moves, other, community), if(moves AND other IS NULL, node, NULL))"
    )
    return _build_membership(
        joined.selectExpr("node", "degree", f"{label_sql} AS label")
    )
