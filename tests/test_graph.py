"""Tests for connected components: correctness and number of iterations to converge."""

import random
from collections import defaultdict
from itertools import pairwise
from unittest.mock import Mock

import pytest

from reelspark.operators import graph
from reelspark.sources.tables import create_literal_table


@pytest.fixture
def passes(monkeypatch) -> Mock:
    merge_spy = Mock(wraps=graph._merge_targets)
    monkeypatch.setattr(graph, "_merge_targets", merge_spy)
    return merge_spy


def collect_components(
    spark, edges: list[tuple], node_type: str = "bigint"
) -> list[list]:
    roots = graph.connected_components(
        create_literal_table(spark, edges, f"a {node_type}, b {node_type}")
    )
    components = defaultdict(list)
    for node, root in roots.collect():
        components[root].append(node)
    assert all(root in nodes for root, nodes in components.items())
    return sorted(map(sorted, components.values()))


def test_star_graphs_and_pairs_converge_in_one_iteration(spark, passes):
    edges = [(0, leaf) for leaf in range(1, 3000)] + [
        (leaf, 5999) for leaf in range(3000, 5999)
    ]
    pairs = [[n, n + 1] for n in range(6000, 7000, 2)]
    expected = [list(range(3000)), list(range(3000, 6000)), *pairs]
    assert collect_components(spark, edges + pairs + edges[:9]) == expected
    assert passes.call_count == 1


def test_path_and_cycle_converge_within_ten_iterations(spark, passes):
    nodes = random.Random(0).sample(range(1000), 1000)
    path, cycle = nodes[:500], nodes[500:]
    edges = [*pairwise(path), *pairwise([*cycle, cycle[0]])]
    assert collect_components(spark, edges) == sorted([sorted(path), sorted(cycle)])
    assert passes.call_count <= 10


def test_ignores_self_loops_and_null_endpoints(spark):
    edges = [("x", "y"), ("y", "x"), ("z", "z"), ("w", None), (None, None)]
    assert collect_components(spark, edges, "string") == [["x", "y"]]
    assert collect_components(spark, []) == []
