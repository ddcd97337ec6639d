"""Test connected components against a reference implementation that merges node sets edge by edge."""

import random
from collections import defaultdict

import pytest

from rosterspan.operators.components import connected_components
from tests.builders import frame

LINKS_SCHEMA = "key int, node int, peer int"


@pytest.mark.parametrize(
    "finish_below", [100_000, 0], ids=["settled in tasks", "contracted to the end"]
)
def test_matches_reference_on_chain_star_and_random_graphs(spark, finish_below):
    rng = random.Random(1)
    graphs = {
        None: [(node, node + 1) for node in range(150)],
        1: [(0, node) for node in range(1, 200)],
        2: [(rng.randrange(300), rng.randrange(300)) for _ in range(170)]
        + [(999, 999)],
    }
    expected = set()
    for key, edges in graphs.items():
        components = []
        for edge in map(frozenset, edges):
            overlapping = [nodes for nodes in components if nodes & edge]
            components = [nodes for nodes in components if not nodes & edge] + [
                edge.union(*overlapping)
            ]
        expected |= {(key, nodes) for nodes in components if len(nodes) > 1}

    edges_df = frame(
        spark,
        [(key, *edge) for key, edges in graphs.items() for edge in edges],
        LINKS_SCHEMA,
    )
    nodes_by_component = defaultdict(list)
    for key, node, component in connected_components(
        edges_df, ["key"], finish_below
    ).collect():
        nodes_by_component[key, component].append(node)
    assert {
        (key, frozenset(nodes)) for (key, _), nodes in nodes_by_component.items()
    } == expected
    assert all(
        component in nodes and len(set(nodes)) == len(nodes)
        for (_, component), nodes in nodes_by_component.items()
    )


def test_empty_input_returns_no_components(spark):
    assert connected_components(frame(spark, [], LINKS_SCHEMA), ["key"]).isEmpty()
