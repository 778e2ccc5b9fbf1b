"""Test the hierarchy and clustering operators against pure-Python graph traversals."""

import random

import pytest

from tests.support import assert_rows_equal, make_df
from vaultweave.operators import hierarchy
from vaultweave.operators.clusters import clusters, build_shared_value_edges


def generate_parent_graph(seed):
    """Return a child-to-parent mapping with a long chain, a long cycle with a tail, a wide star, a self-loop and random edges."""
    rng = random.Random(seed)
    parents = {n: n - 1 for n in range(1, 150)} | {0: None}
    parents |= {n: n - 1 for n in range(201, 300)} | {200: 270}
    parents |= {n: 5 for n in range(300, 380)} | {380: 380, 381: 380, 382: 999}
    parents |= {n: rng.choice([None, *range(400, 470)]) for n in range(400, 460)}
    shuffled_ids = dict(enumerate(rng.sample(range(-500, 500), 1000))) | {None: None}
    return {
        shuffled_ids[node]: shuffled_ids[parent] for node, parent in parents.items()
    }


GRAPH_CASES = {
    "empty": {},
    "roots only": {1: None, 2: 3},
    "ring only": {n: (n + 1) % 17 for n in range(17)},
    "chain of four": {n: n + 1 for n in range(4)},
    "chain of seventeen": {n: n + 1 for n in range(17)},
    "tangled": generate_parent_graph(1),
}


def get_ancestor_path(parents, node):
    path = []
    while node in parents and node not in path:
        path.append(node)
        node = parents[node]
    return path


def value_of(node):
    return None if node % 3 == 0 else node


def nodes(parents):
    rows = [(node, parent, value_of(node)) for node, parent in parents.items()]
    return make_df("id bigint, parent bigint, value bigint", rows + rows[::5])


@pytest.mark.parametrize("parents", GRAPH_CASES.values(), ids=GRAPH_CASES)
def test_roots(parents):
    paths = {node: get_ancestor_path(parents, node) for node in parents}
    expected = [
        (
            (node, None, None, True)
            if parents[path[-1]] in parents
            else (node, path[-1], len(path) - 1, False)
        )
        for node, path in paths.items()
    ]
    assert_rows_equal(
        hierarchy.roots(nodes(parents), key="id", parent="parent"), expected
    )


@pytest.mark.parametrize("parents", GRAPH_CASES.values(), ids=GRAPH_CASES)
def test_rollup(parents):
    paths = {node: get_ancestor_path(parents, node) for node in parents}
    expected = []
    for ancestor in parents:
        subtree_nodes = [node for node, path in paths.items() if ancestor in path]
        values = [value for value in map(value_of, subtree_nodes) if value is not None]
        expected.append((ancestor, len(subtree_nodes), sum(values) if values else None))
    assert_rows_equal(
        hierarchy.rollup(nodes(parents), key="id", parent="parent", value="value"),
        expected,
    )


@pytest.mark.parametrize(
    "parents", [GRAPH_CASES["empty"], GRAPH_CASES["tangled"]], ids=["empty", "tangled"]
)
def test_clusters_transitively_connect_nodes_with_shared_values(parents):
    node_values = [
        (node, value)
        for node in parents
        for value in (node, node, parents[node])
        if value is not None
    ]
    components = []
    for value in {value for _, value in node_values}:
        matching_nodes = {
            node for node, node_value in node_values if node_value == value
        }
        overlapping = [
            component for component in components if component & matching_nodes
        ]
        components = [
            component for component in components if component not in overlapping
        ] + [matching_nodes.union(*overlapping)]

    df = make_df("id bigint, value bigint", node_values)
    clusters_df = clusters(
        df, build_shared_value_edges(df, key="id", value="value"), key="id"
    )
    assert_rows_equal(
        clusters_df,
        [
            (node, min(component), len(component))
            for component in components
            for node in component
        ],
    )
