"""Centrality and shortest paths on an edge table `(source, target, weight)` with one row per directed pair.

Each iteration is a join and an aggregation. A convergence check returns only one scalar to the driver, and the state
is materialized to shared storage between checks to truncate the lineage.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit

from tripmart.operators.joins import broadcast_if_small
from tripmart.operators.merging import union_all
from tripmart.workspace import (
    materialize,
    materialize_with_metric,
    repartition_for_fanout,
)

# Virtual node that all random jumps pass through. Real node IDs are 32-bit integers, so this ID cannot collide.
_TELEPORT_NODE_ID = f"{2**40}L"
_ITERATIONS_PER_CHECK = 8
# Relative rounding error from summing the same weights in a different order. Smaller improvements are ignored.
_FLOAT_TOLERANCE = 1e-12


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute weighted PageRank `(node, score)` for a graph without self-loops. Scores sum to 1.

    Random jumps, including those from dangling nodes, are modelled as edges through a virtual teleport node. An
    iteration then needs no global sum, so several can run in one query plan. The teleport node is excluded from the
    final scores.
    """
    edges = materialize(edges)
    endpoints = edges.selectExpr(
        "stack(2, source, double(weight), target, 0D) AS (source, weight)"
    )
    nodes, node_count = materialize_with_metric(
        endpoints.groupBy("source").agg(F.sum("weight").alias("outflow")), count("*")
    )
    uniform_prob = f"{1 / max(node_count, 1)}D"
    transition_dfs = (
        edges.join(nodes, "source").selectExpr(
            "source", "target", f"{damping}D * weight / outflow"
        ),
        nodes.selectExpr(
            "source", _TELEPORT_NODE_ID, f"if(outflow > 0, {1 - damping}D, 1D)"
        ),
        nodes.selectExpr(_TELEPORT_NODE_ID, "source", f"{damping}D * {uniform_prob}"),
        # A self-loop on the teleport node prevents probability mass from oscillating between it and dangling nodes.
        nodes.selectExpr(
            _TELEPORT_NODE_ID, _TELEPORT_NODE_ID, f"{1 - damping}D * {uniform_prob}"
        ),
    )
    transitions = broadcast_if_small(
        union_all(df.toDF("node", "target", "chance") for df in transition_dfs)
    )

    ranks = nodes.selectExpr("bigint(source) AS node", f"{uniform_prob} AS mass")
    delta = 1.0
    while delta > tolerance:
        next_ranks = ranks
        for _ in range(_ITERATIONS_PER_CHECK):
            contributions = next_ranks.join(transitions, "node").groupBy(
                col("target").alias("node")
            )
            next_ranks = contributions.agg(expr("sum(mass * chance) AS mass"))
        with_previous = next_ranks.join(
            ranks.selectExpr("node", "mass AS earlier"), "node", "left"
        )
        ranks, delta = materialize_with_metric(
            with_previous, expr("sum(abs(mass - ifnull(earlier, 0)))")
        )

    node_ranks = ranks.filter(f"node != {_TELEPORT_NODE_ID}")
    return node_ranks.select(
        col("node").cast("int"),
        (col("mass") / node_ranks.select(F.sum("mass")).scalar()).alias("score"),
    )


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Compute the minimum total `weight` from each node to every other reachable node. Weights must be positive.

    Runs Bellman-Ford from all sources at once. Each iteration extends only the paths that improved in the previous one.
    """
    edges = materialize(edges)
    next_hops = broadcast_if_small(
        edges.selectExpr("source AS target", "target AS next", "weight AS step")
    )
    paths = edges.withColumn("improved", lit(True))
    improved = True
    while improved:
        candidate_paths = (
            repartition_for_fanout(paths.filter("improved"), "source")
            .join(next_hops, "target")
            .filter("source != next")
            .selectExpr("source", "next AS target", "weight + step AS offered")
        )
        best_paths = (
            candidate_paths.unionByName(
                paths.selectExpr("source", "target", "weight AS known"),
                allowMissingColumns=True,
            )
            .groupBy("source", "target")
            .agg(
                expr("least(min(known), min(offered)) AS weight"),
                expr(
                    f"min(known) IS NULL OR min(offered) < min(known) * (1 - {_FLOAT_TOLERANCE}) AS improved"
                ),
            )
        )
        paths, improved = materialize_with_metric(best_paths, count_if("improved"))
    return paths.drop("improved")
