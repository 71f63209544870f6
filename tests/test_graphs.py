import random
from collections import defaultdict

import pytest

from starloom.operators.components import group_by_shared_identifiers
from starloom.operators.hierarchy import find_ancestors, subtree_totals
from tests.support import create_df, collect_sorted

pytestmark = pytest.mark.usefixtures("many_partitions")


def build_edge_case_hierarchy():
    """Build a parent map with a deep chain, high fan-out, cycles of varying length with tails, and null or unknown parents."""
    node_ids = iter(random.Random(3).sample(range(-500, 500), 200))
    parents = {}
    for chain_length, cycle_length in [
        (40, 0),
        (1, 1),
        (5, 2),
        (4, 4),
        (30, 19),
        (1, 0),
    ]:
        chain = [next(node_ids) for _ in range(chain_length)]
        parents |= dict(
            zip(chain, [*chain[1:], chain[-cycle_length] if cycle_length else None])
        )
    fan_out_node = next(iter(parents))
    return (
        parents
        | {next(node_ids): fan_out_node for _ in range(50)}
        | {next(node_ids): 9999}
    )


def get_ancestor_chain(parents, node):
    chain = []
    while node in parents and node not in chain:
        chain.append(node)
        node = parents[node]
    return chain


HIERARCHIES = {
    "tangled": build_edge_case_hierarchy(),
    "one loop": {node: (node + 7) % 23 for node in range(23)},
}


@pytest.mark.parametrize("parents", HIERARCHIES.values(), ids=HIERARCHIES)
def test_ancestors_match_naive_traversal(spark, parents):
    expected = [
        (node, ancestor, depth)
        for node in parents
        for depth, ancestor in enumerate(get_ancestor_chain(parents, node))
    ]
    assert collect_sorted(
        find_ancestors(create_df(spark, "node long, parent long", parents.items()))
    ) == sorted(expected)


@pytest.mark.parametrize("parents", HIERARCHIES.values(), ids=HIERARCHIES)
def test_subtree_totals_match_naive_traversal(spark, parents):
    subtrees = {
        node: [other for other in parents if node in get_ancestor_chain(parents, other)]
        for node in parents
    }
    expected = [
        (
            node,
            node**3,
            len(subtree),
            sum(member**3 for member in subtree),
            parents[node] in subtree,
        )
        for node, subtree in subtrees.items()
    ]
    nodes_df = create_df(
        spark,
        "node long, parent long, amount long",
        [(*edge, edge[0] ** 3) for edge in parents.items()],
    )
    assert collect_sorted(subtree_totals(nodes_df)) == sorted(expected)


def test_connected_components_match_naive_set_merging(spark):
    rng = random.Random(4)
    keys = rng.sample(range(-1000, 1000), 400)
    chain_edges = [
        (key, f"link {i + offset}")
        for i, key in enumerate(keys[:100])
        for offset in (0, 1)
    ]
    skewed_edges = [(key, "shared by a third") for key in keys[100:233]]
    random_edges = [
        (rng.choice(keys[230:390]), rng.choice([None, *map(str, range(120))]))
        for _ in range(200)
    ]
    edges = chain_edges + skewed_edges + skewed_edges + random_edges

    keys_by_identifier, components = defaultdict(list), {key: {key} for key in keys}
    for key, identifier in edges:
        keys_by_identifier[identifier].append(key)
    keys_by_identifier.pop(None, None)
    for connected_keys in keys_by_identifier.values():
        merged = set().union(*(components[key] for key in connected_keys))
        components |= dict.fromkeys(merged, merged)

    records_df = create_df(spark, "k long", [(key,) for key in keys])
    grouped_df = group_by_shared_identifiers(
        records_df, "k", create_df(spark, "k long, identifier string", edges)
    )
    assert collect_sorted(grouped_df) == sorted(
        (key, min(component)) for key, component in components.items()
    )
