"""Tests comparing the graph jobs with dense-matrix reference implementations."""

import random

import numpy as np
import pytest

from tests.comparing import to_sorted_tuples, run_sql
from tripmart.analytics import queries
from tripmart.operators.communities import find_communities
from tripmart.operators.graphs import page_rank, shortest_paths
from tripmart.schemas import DOUBLE, INT, make_schema
from tripmart.workspace import create_small_dataframe

EDGE_SCHEMA = make_schema(source=INT, target=INT, weight=DOUBLE)
ROUTES_SQL = "FROM (${facts}) WHERE pickup_location_id <> dropoff_location_id"
FLOWS_SQL = f"SELECT pickup_location_id, dropoff_location_id, count(*) {ROUTES_SQL} GROUP BY ALL"


def build_adjacency_matrix(
    edges: list[tuple], fill_value: float = 0.0
) -> tuple[list[int], np.ndarray]:
    nodes = sorted({node for edge in edges for node in edge[:2]})
    node_index = {node: index for index, node in enumerate(nodes)}
    weights = np.full((len(nodes), len(nodes)), fill_value)
    for source, target, weight in edges:
        weights[node_index[source], node_index[target]] = weight
    return nodes, weights


def assert_page_rank(actual: list[tuple], edges: list[tuple]) -> None:
    nodes, weights = build_adjacency_matrix(edges)
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = weights / weights.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transition_matrix.T,
        np.full(len(nodes), 0.15 / len(nodes)),
    )
    assert dict(actual) == pytest.approx(dict(zip(nodes, scores)), rel=1e-8)


def assert_local_optimum(
    community_by_node: dict[int, int],
    edges: list[tuple],
    baseline_labels: dict[int, object],
) -> None:
    nodes, weights = build_adjacency_matrix(edges)
    normalized_weights = (weights + weights.T) / (2 * weights.sum())
    modularity_matrix = normalized_weights - np.outer(
        normalized_weights.sum(axis=0), normalized_weights.sum(axis=0)
    )

    def build_membership_matrix(labels: dict) -> np.ndarray:
        unique_labels = {labels.get(node) for node in nodes}
        return np.array(
            [[labels.get(node) == label for label in unique_labels] for node in nodes],
            float,
        )

    membership = build_membership_matrix(community_by_node)
    baseline_membership = build_membership_matrix(baseline_labels)
    community_modularity = membership.T @ modularity_matrix @ membership
    node_affinity = (
        modularity_matrix - np.diag(np.diag(modularity_matrix))
    ) @ membership
    assert sorted(community_by_node) == nodes
    assert all(
        label == min(node for node in nodes if community_by_node[node] == label)
        for label in set(community_by_node.values())
    )
    assert (
        2
        * (
            np.maximum(node_affinity.max(axis=1), 0)
            - (node_affinity * membership).sum(axis=1)
        ).max()
        <= 0.001
    )
    assert (
        2 * (community_modularity - np.diag(np.diag(community_modularity))).max()
        <= 0.001
    )
    assert (
        np.trace(community_modularity)
        >= np.trace(baseline_membership.T @ modularity_matrix @ baseline_membership)
        - 1e-12
    )


def test_zone_ranks_match_exact_page_rank(spark, data_dir):
    assert_page_rank(
        to_sorted_tuples(queries.zone_flow_rank(spark, data_dir)),
        to_sorted_tuples(run_sql(data_dir, FLOWS_SQL)),
    )


def test_page_rank_handles_dangling_nodes_and_rank_sinks(spark):
    edges = [(1, 2, 3.0), (1, 3, 1.0), (1, 4, 1.0), (4, 5, 1.0), (5, 4, 2.0)]
    assert_page_rank(
        to_sorted_tuples(page_rank(create_small_dataframe(spark, edges, EDGE_SCHEMA))),
        edges,
    )


def test_fastest_paths_match_floyd_warshall(spark, data_dir):
    durations_sql = f"""
        SELECT pickup_location_id, dropoff_location_id, median(trip_duration) {ROUTES_SQL} AND trip_duration > 0
        GROUP BY ALL
    """
    nodes, direct = build_adjacency_matrix(
        to_sorted_tuples(run_sql(data_dir, durations_sql)), np.inf
    )
    shortest = direct.copy()
    for via in range(len(nodes)):
        shortest = np.minimum(shortest, shortest[:, [via]] + shortest[[via], :])
    np.fill_diagonal(shortest, np.inf)
    direct[np.isinf(direct)] = np.nan
    expected = [
        (nodes[a], nodes[b], shortest[a, b], direct[a, b])
        for a, b in np.argwhere(np.isfinite(shortest))
    ]
    actual = np.array(
        to_sorted_tuples(queries.fastest_zone_paths(spark, data_dir)), float
    )
    np.testing.assert_allclose(actual, expected, rtol=1e-10)


def test_shortest_paths_have_no_hop_limit(spark):
    edges = [(node, node + 1, 1.0) for node in range(12)] + [(0, 12, 50.0)]
    expected = [
        (start, end, end - start) for start in range(13) for end in range(start + 1, 13)
    ]
    assert (
        to_sorted_tuples(
            shortest_paths(create_small_dataframe(spark, edges, EDGE_SCHEMA))
        )
        == expected
    )


def test_community_modularity_is_locally_optimal_and_at_least_borough_baseline(
    spark, data_dir
):
    actual = to_sorted_tuples(queries.zone_flow_communities(spark, data_dir))
    boroughs = dict(
        to_sorted_tuples(
            run_sql(data_dir, "SELECT location_id, borough FROM (${main_locations})")
        )
    )
    assert all(borough == boroughs.get(zone) for zone, borough, _ in actual)
    assert_local_optimum(
        {zone: community for zone, _, community in actual},
        to_sorted_tuples(run_sql(data_dir, FLOWS_SQL)),
        boroughs,
    )


def test_planted_communities_are_recovered(spark):
    rng = random.Random(0)
    edges = [
        (a, b, rng.uniform(5, 9) if a // 8 == b // 8 else rng.random())
        for a in range(32)
        for b in range(a)
    ]
    communities_df = find_communities(create_small_dataframe(spark, edges, EDGE_SCHEMA))
    assert to_sorted_tuples(communities_df) == [
        (node, node - node % 8) for node in range(32)
    ]
