import random
from collections import defaultdict

import pytest

from tests.brute_force import find_connected_components
from tests.support import create_df, to_tuples
from zvirka.operators.components import connected_components


def compute_components(edges, **options):
    nodes_by_component = defaultdict(list)
    for node, component in to_tuples(connected_components(edges, **options)):
        nodes_by_component[component].append(node)
    assert all(
        component in nodes and len(nodes) == len(set(nodes))
        for component, nodes in nodes_by_component.items()
    )
    return set(map(frozenset, nodes_by_component.values()))


@pytest.mark.parametrize("chunk_edges", [100, 10_000])
def test_matches_brute_force_on_chain_star_and_random_graphs(spark, chunk_edges):
    rng = random.Random(7)
    chain_edges = [(node, node + 1) for node in range(400)]
    star_edges = [(1000, node) for node in range(1001, 1300)]
    random_edges = [
        (rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(200)
    ]
    edges = chain_edges + star_edges + random_edges + star_edges[:5] + [(5000, 5000)]
    assert compute_components(
        create_df(spark, "a bigint, b bigint", edges), chunk_edges=chunk_edges
    ) == find_connected_components(edges)


def test_supports_string_nodes_and_ignores_edges_with_null_endpoints(spark):
    edges = create_df(
        spark, "a string, b string", [("я", ""), ("", "📌"), ("x", None), ("y", "z")]
    )
    assert compute_components(edges) == {frozenset(["я", "", "📌"]), frozenset("yz")}


def test_empty_graph_has_no_components(spark):
    assert compute_components(create_df(spark, "a string, b string", [])) == set()
