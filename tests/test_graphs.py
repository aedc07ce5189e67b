"""Compare graph algorithms and the fuzzy join with brute-force results on deep, cyclic and skewed inputs."""

from collections import defaultdict
from itertools import product
from random import Random

import pyarrow.dataset as ds
import pytest
from pyspark.sql import DataFrameWriter

from fallow.operators.graphs import (
    connected_components,
    nearest_marked_ancestor,
    propagate_labels,
    strongly_connected_components,
    transitive_closure,
)
from fallow.operators.identity import join_within_one_edit
from fallow.operators.nesting import aggregate_nested_groups
from tests.support import rows

EDGE_SCHEMA = "source string, target string"
MEMBERSHIP_SCHEMA = "group string, member string, weight int"


def generate_random_edges(
    num_nodes: int, num_edges: int, seed: int
) -> list[tuple[str, str]]:
    rng = Random(seed)
    return [
        (f"n{rng.randrange(num_nodes)}", f"n{rng.randrange(num_nodes)}")
        for _ in range(num_edges)
    ]


def make_chain_edges(length: int) -> list[tuple[str, str]]:
    return [(f"c{i}", f"c{i + 1}") for i in range(length)]


def find_reachable_nodes(start: str, edges) -> set[str]:
    visited = {start}
    while (
        frontier := {target for source, target in edges if source in visited} - visited
    ):
        visited |= frontier
    return visited


def test_connected_components_on_long_chains_stars_and_random_edges(spark):
    edges = (
        generate_random_edges(60, 45, seed=1)
        + make_chain_edges(100)
        + [("hub", f"s{i}") for i in range(80)]
    )
    components = defaultdict(set)
    for node, component in rows(
        connected_components(spark.createDataFrame(edges, EDGE_SCHEMA))
    ):
        components[component].add(node)

    undirected_edges = [edge for a, b in edges if a != b for edge in ((a, b), (b, a))]
    assert set().union(*components.values()) == {node for node, _ in undirected_edges}
    assert components == {
        component: find_reachable_nodes(component, undirected_edges)
        for component in components
    }


def test_transitive_closure_on_deep_chain_and_cycles(spark):
    edges = generate_random_edges(20, 28, seed=2) + make_chain_edges(20)
    expected = {
        (source, node)
        for source, _ in edges
        for node in find_reachable_nodes(source, edges) - {source}
    }
    assert rows(
        transitive_closure(spark.createDataFrame(edges, EDGE_SCHEMA))
    ) == sorted(expected)


@pytest.mark.parametrize(
    "shape",
    [
        make_chain_edges(300),
        make_chain_edges(3)
        + [edge for n in range(90) for edge in ((f"s{n}", "c1"), ("c2", f"s{n}"))],
    ],
    ids=["deep", "crowded"],
)
def test_labels_propagate_to_any_depth_from_nearest_seed(spark, shape):
    edges = shape + generate_random_edges(25, 40, seed=6)
    seeds = [
        ("c0", "admin"),
        ("c0", "admin"),
        *((f"n{i}", "admin") for i in range(4)),
        ("n5", "viewer"),
    ]
    expected, frontier, hops = {}, {(node, label, node) for node, label in seeds}, 0
    while frontier:
        for node, label, origin in sorted(frontier):
            expected.setdefault((node, label), (hops, origin))
        successors = {
            (target, label, origin)
            for node, label, origin in frontier
            for s, target in edges
            if s == node
        }
        frontier, hops = {
            step for step in successors if step[:2] not in expected
        }, hops + 1

    inputs = spark.createDataFrame(
        seeds, "node string, label string"
    ), spark.createDataFrame(edges, EDGE_SCHEMA)
    assert rows(propagate_labels(*inputs)) == sorted(
        key + value for key, value in expected.items()
    )


def test_nearest_marked_ancestor_handles_any_depth_and_terminates_on_cycles(spark):
    chain = [(i, i + 1, i in (3, 70)) for i in range(73)]
    cycles = [
        (100, 101, False),
        (101, 100, False),
        (102, 102, False),
        (103, 100, False),
        (104, None, False),
    ]
    nodes_df = spark.createDataFrame(
        chain + cycles, "node int, parent int, marked boolean"
    )
    expected = [(node, 3, 3 - node) for node in range(3)] + [
        (node, 70, 70 - node) for node in range(4, 70)
    ]
    assert rows(nearest_marked_ancestor(nodes_df)) == expected


def test_strongly_connected_components_on_long_and_linked_cycles(spark):
    edges = (
        generate_random_edges(30, 45, seed=7)
        + make_chain_edges(70)
        + [("c70", "c0"), ("c5", "n1"), ("n2", "n2")]
    )
    components = defaultdict(set)
    for node, component in rows(
        strongly_connected_components(spark.createDataFrame(edges, EDGE_SCHEMA))
    ):
        components[component].add(node)

    reversed_edges = [(target, source) for source, target in edges]
    expected = {
        frozenset(
            find_reachable_nodes(node, edges)
            & find_reachable_nodes(node, reversed_edges)
        )
        for node, _ in edges
    }
    assert {frozenset(nodes) for nodes in components.values() if len(nodes) > 1} == {
        c for c in expected if len(c) > 1
    }


def reference_totals(edges, memberships) -> list[tuple[str, int]]:
    children, totals = defaultdict(set), []
    for group, *entry in edges + memberships:
        children[group].add(entry[0] if len(entry) == 1 else tuple(entry))
    for group in sorted(children):
        visited = frontier = {group}
        while (
            frontier := set().union(*(children.get(node, ()) for node in frontier))
            - visited
        ):
            visited |= frontier
        if weights := [entry[1] for entry in visited if isinstance(entry, tuple)]:
            totals.append((group, sum(weights)))
    return totals


def make_shared_hub_graph(prefix: str, num_hubs: int, size: int) -> tuple[list, list]:
    """Build hubs with `size` parents and members each. Each member is also in one subgroup and one parent of its hub."""
    hub_members = [
        (f"{prefix}{hub}", f"{prefix}{hub}.{i}")
        for hub in range(num_hubs)
        for i in range(size)
    ]
    edges = [
        edge
        for hub, member in hub_members
        for edge in ((f"above {member}", hub), (hub, f"below {member}"))
    ]
    return edges, [
        (group, member, 1)
        for hub, member in hub_members
        for group in (hub, f"below {member}", f"above {member}")
    ]


@pytest.fixture
def stored_sizes(monkeypatch):
    """Record the row count of each intermediate result written to Parquet."""
    row_counts = []
    original_write = DataFrameWriter.parquet

    def write_and_count(writer, path):
        original_write(writer, path)
        row_counts.append(ds.dataset(path.removeprefix("file:")).count_rows())

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_count)
    return row_counts


def test_nested_totals_count_every_member_once(spark):
    edges = generate_random_edges(70, 75, seed=3) + generate_random_edges(5, 8, seed=4)
    memberships = [
        (group, member, int(member[1:]) + 1)
        for group, member in generate_random_edges(80, 160, seed=5)
    ]
    inputs = spark.createDataFrame(edges, EDGE_SCHEMA), spark.createDataFrame(
        memberships, MEMBERSHIP_SCHEMA
    )
    assert rows(aggregate_nested_groups(*inputs, ["weight"])) == reference_totals(
        edges, memberships
    )


def test_nested_totals_avoid_row_explosion_on_large_and_small_hubs(spark, stored_sizes):
    edges, memberships = (
        large + small
        for large, small in zip(
            make_shared_hub_graph("l", 20, 100), make_shared_hub_graph("s", 200, 30)
        )
    )
    inputs = spark.createDataFrame(edges, EDGE_SCHEMA), spark.createDataFrame(
        memberships, MEMBERSHIP_SCHEMA
    )
    assert rows(aggregate_nested_groups(*inputs, ["weight"])) == reference_totals(
        edges, memberships
    )
    assert max(stored_sizes) <= len(edges) + len(memberships)


def test_nested_totals_avoid_row_explosion_on_large_cyclic_graphs(spark, stored_sizes):
    star = [edge for i in range(5_000) for edge in ((f"g{i}", "hub"), ("hub", f"g{i}"))]
    rings = [
        (f"r{ring}.{i}", f"r{ring}.{(i + 1) % 30}")
        for ring in range(100)
        for i in range(30)
    ]
    groups = sorted({group for group, _ in star + rings})
    memberships_df = spark.createDataFrame(
        [(group, f"member of {group}", 1) for group in groups], MEMBERSHIP_SCHEMA
    )
    totals_df = aggregate_nested_groups(
        spark.createDataFrame(star + rings, EDGE_SCHEMA), memberships_df, ["weight"]
    )
    assert rows(totals_df) == [
        (group, 30 if group[0] == "r" else 5_001) for group in groups
    ]
    assert max(stored_sizes) <= len(star + rings + groups)


def test_fuzzy_join_finds_all_pairs_within_one_edit(spark):
    def generate_single_edits(text: str) -> set[str]:
        splits = [
            (text[:position], text[position:]) for position in range(len(text) + 1)
        ]
        return {
            head + char + tail[skip:]
            for head, tail in splits
            for char in ("", *alphabet)
            for skip in (0, 1)
        }

    alphabet = "aé😀"
    texts = [
        "".join(letters)
        for length in range(1, 5)
        for letters in product(alphabet, repeat=length)
    ]
    expected = [
        (a, b, int(a != b))
        for a in texts
        for b in generate_single_edits(a).intersection(texts)
    ]
    texts_df = spark.createDataFrame([(text,) for text in texts * 2], "text string")
    assert rows(
        join_within_one_edit(texts_df.toDF("left"), texts_df.toDF("right"))
    ) == sorted(expected)
