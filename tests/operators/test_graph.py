import random
from collections import Counter, defaultdict
from itertools import pairwise

import pytest

from tests.support.builders import make_df
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.graphs import reference_components, reference_page_rank
from zonetrail.operators import graph


@pytest.fixture(scope="module")
def links():
    """Return edges forming a random subgraph, a hub, a cycle, an isolated reciprocal pair and a dangling node."""
    rng = random.Random(1)
    random_edges = {tuple(rng.sample(range(60), 2)) for _ in range(90)}
    hub_edges = {(-(2**40), leaf) for leaf in [5, *range(100, 130)]}
    return sorted(
        random_edges
        | hub_edges
        | set(pairwise([*range(200, 207), 200]))
        | {(300, 301), (301, 300), (400, 401)}
    )


@pytest.fixture(autouse=True)
def split_hubs(monkeypatch):
    monkeypatch.setattr(graph, "MAX_TARGETS_PER_ROW", 4)


def make_edges_df(spark, edges):
    return make_df(spark, edges, "source bigint, target bigint")


def build_adjacency(edges):
    adjacency = defaultdict(set)
    for a, b in edges:
        adjacency[a].add(b)
        adjacency[b].add(a)
    return adjacency


def make_symmetric_edges_df(spark, adjacency):
    return make_edges_df(
        spark,
        [
            (node, neighbour)
            for node, neighbours in adjacency.items()
            for neighbour in neighbours
        ],
    )


def most_common_label(labels):
    votes = Counter(labels)
    return min(votes, key=lambda label: (-votes[label], label))


def test_connected_components_with_long_chain_and_self_loops(spark, links):
    edges = [*links, *pairwise(range(1000, 1400)), (7, 7), (500, 500), (300, 301)]
    expected = [
        (node, min(component), len(component))
        for node, component in reference_components(edges).items()
    ]
    assert_same_rows(graph.connected_components(make_edges_df(spark, edges)), expected)


@pytest.mark.parametrize("tolerance", [0.01, 0.0001])
def test_page_rank_converges_within_tolerance(spark, links, tolerance):
    scores = dict(
        collect_sorted_rows(
            graph.page_rank(make_edges_df(spark, links), tolerance=tolerance)
        )
    )
    assert scores == pytest.approx(reference_page_rank(links), rel=tolerance)


def test_label_propagation_matches_brute_force(spark, links):
    adjacency = build_adjacency(links)
    labels = {node: node for node in adjacency}
    for _ in range(3):
        labels = {
            node: most_common_label(labels[voter] for voter in [node, *neighbours])
            for node, neighbours in adjacency.items()
        }
    assert_same_rows(
        graph.propagate_labels(make_symmetric_edges_df(spark, adjacency), steps=3),
        list(labels.items()),
    )


def test_label_spreading_matches_brute_force(spark, links):
    adjacency = build_adjacency(links)
    seeds = {1: 30, 2: 20, 3: 10, 200: 40, 999: 50}
    visited, frontier, hops = {}, seeds, 0
    while frontier:
        visited |= {node: (node, label, hops) for node, label in frontier.items()}
        votes = {
            node: [
                frontier[neighbour] for neighbour in neighbours if neighbour in frontier
            ]
            for node, neighbours in adjacency.items()
        }
        frontier, hops = {
            node: most_common_label(labels)
            for node, labels in votes.items()
            if labels and node not in visited
        }, hops + 1
    seeds_df = make_df(spark, seeds.items(), "node bigint, label int")
    actual_df = graph.spread_labels(make_symmetric_edges_df(spark, adjacency), seeds_df)
    assert_same_rows(actual_df, list(visited.values()))
