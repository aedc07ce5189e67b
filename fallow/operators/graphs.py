"""Graph algorithms implemented as iterative joins, for renames, nested groups and reporting lines.

Each iteration is materialized to shared scratch storage, which truncates the lineage and limits
recomputation after an executor failure to one iteration. No traversal collects a node's neighbours
into a single row or limits the depth.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import count, repeat

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from fallow.operators.skew import skew_safe_join, mark
from fallow.storage.scratch import materialize, materialize_and_count

# A traversal doubles its stride only while the self-join yields at most this many rows per original edge.
JUMPS_PER_EDGE = 8


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign each `node` of the undirected edges (`source`, `target`) a `component`, identified by a member node.

    Each iteration merges every node into the neighbour with the lowest hash, using a new seed each
    time. The graph shrinks by a constant factor per iteration, even along a chain, and fully
    contracted components drop out (randomised contraction: Bögeholz, Brand and Todor, ICDE 2020).
    Self-loops are ignored.
    """
    mappings = []
    edges, edge_count = materialize_and_count(_canonicalize_edges(edges))
    while edge_count or not mappings:
        mapping = _min_hash_neighbour(edges, seed=len(mappings))
        mappings.append(mapping)
        for endpoint in ("source", "target"):
            edges = skew_safe_join(
                edges, mapping.toDF(endpoint, "component"), endpoint, "inner"
            )
            edges = edges.drop(endpoint).withColumnRenamed("component", endpoint)
        edges, edge_count = materialize_and_count(_canonicalize_edges(edges))
    return reduce(_compose_component_mappings, reversed(mappings))


def strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Assign a `component` to each `node` on a cycle of the directed edges (`source`, `target`).

    A component is identified by one of its members. Some nodes on no cycle are returned as singleton
    components. Each iteration finds the minimum hash among every node's ancestors and among its
    descendants. If the two match, the node is on a cycle with the node that has that hash. An edge
    whose endpoints differ in either value is on no cycle. Iteration continues on the remaining edges.
    """
    components = []
    edges, edge_count = materialize_and_count(_trim_edges(edges))
    while edge_count or not components:
        labels = _min_ancestor_and_descendant(edges, edge_count, seed=len(components))
        is_resolved = col("above") == col("below")
        components.append(
            labels.filter(is_resolved).select(
                "node", col("above.node").alias("component")
            )
        )
        edges = skew_safe_join(
            edges,
            labels.filter(~is_resolved).withColumnRenamed("node", "source"),
            "source",
            "inner",
        )
        edges = skew_safe_join(
            edges,
            labels.withColumnRenamed("node", "target"),
            ["target", "above", "below"],
            "left_semi",
        )
        edges, edge_count = materialize_and_count(
            _trim_edges(edges.select("source", "target"))
        )
    return reduce(DataFrame.union, components)


def transitive_closure(edges: DataFrame) -> DataFrame:
    """Return every pair (`source`, `target`) of distinct nodes connected by a directed path.

    Each iteration doubles the maximum path length by extending only the shortest paths of the
    current maximum length, so the number of iterations is logarithmic in the depth.
    """
    paths = edges.withColumn("length", lit(1))
    for max_length in (2**iteration for iteration in count()):
        shortest_paths = (
            paths.filter(col("source") != col("target"))
            .groupBy("source", "target")
            .agg(F.min("length").alias("length"))
        )
        is_longest = col("length") == max_length
        closure, frontier_size = materialize_and_count(shortest_paths, is_longest)
        if not frontier_size:
            break
        frontier = closure.filter(is_longest).select(
            "source", col("target").alias("via")
        )
        extended_paths = skew_safe_join(
            frontier, closure.withColumnRenamed("source", "via"), "via", "inner"
        )
        paths = closure.unionByName(
            extended_paths.drop("via").withColumn("length", col("length") + max_length)
        )
    return closure.select("source", "target")


def propagate_labels(seeds: DataFrame, edges: DataFrame) -> DataFrame:
    """Propagate each `label` from its seed nodes along the directed edges (`source`, `target`).

    Returns one row per `node` and `label` that reaches it, with the nearest seed as `origin` (the
    smallest on a tie) and its distance in `hops`. The state is one row per node and label, regardless
    of the number of seeds, paths or cycles. The stride doubles each iteration, unless a node with
    high in-degree and out-degree would produce too many k-hop pairs.
    """
    visited = seeds.select(
        "node", "label", lit(0).alias("hops"), col("node").alias("origin")
    )
    depth = 0
    for hop_pairs, stride in _iter_k_hop_pairs(*materialize_and_count(edges)):
        frontier = visited.filter(col("hops") > depth - stride).withColumnRenamed(
            "node", "source"
        )
        messages = skew_safe_join(hop_pairs, frontier, "source", "inner").select(
            col("target").alias("node"),
            "label",
            (col("hops") + stride).alias("hops"),
            "origin",
        )
        nearest = (
            visited.unionByName(messages)
            .groupBy("node", "label")
            .agg(F.min(struct("hops", "origin")).alias("nearest"))
            .select("node", "label", "nearest.*")
        )
        depth += stride
        visited, count_at_depth = materialize_and_count(nearest, col("hops") == depth)
        if not count_at_depth:
            break
    return visited


def nearest_marked_ancestor(nodes: DataFrame) -> DataFrame:
    """Return the nearest marked `ancestor` and its `hops` for each unmarked node in (`node`, `parent`, `marked`).

    Nodes whose parent chain ends or cycles before a marked node are omitted. Pointer jumping
    doubles the search distance each iteration. The loop stops when an iteration resolves no new
    nodes, because any longer chain would contain a node resolved in that iteration.
    """
    pointers = nodes.filter(~col("marked")).select(
        "node", col("parent").alias("ancestor"), lit(1).alias("hops")
    )
    marked = nodes.filter("marked").select(col("node").alias("ancestor"))
    pointers, resolved_count = materialize_and_count(
        mark(pointers, marked, "ancestor", "found"), col("found")
    )
    prev_resolved_count = 0
    while resolved_count > prev_resolved_count:
        unresolved = pointers.filter(~col("found")).select(
            "node", col("ancestor").alias("via"), col("hops").alias("hops_so_far")
        )
        next_pointers = skew_safe_join(
            unresolved, pointers.withColumnRenamed("node", "via"), "via", "inner"
        ).select(
            "node",
            "ancestor",
            (col("hops_so_far") + col("hops")).alias("hops"),
            "found",
        )
        prev_resolved_count = resolved_count
        pointers, resolved_count = materialize_and_count(
            pointers.filter("found").unionByName(next_pointers), col("found")
        )
    return pointers.filter("found").select("node", "ancestor", "hops")


def _iter_k_hop_pairs(
    edges: DataFrame, edge_count: int
) -> Iterator[tuple[DataFrame, int]]:
    """Yield the node pairs connected by exactly `stride` hops, along with that stride, for each iteration."""
    hop_pairs, stride = edges, 1
    while True:
        yield hop_pairs, stride
        if _count_two_hop_paths(hop_pairs) > JUMPS_PER_EDGE * edge_count:
            yield from repeat((hop_pairs, stride))
        hop_pairs = materialize(_two_hop_pairs(hop_pairs))
        stride = 2 * stride


def _trim_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, then keep edges whose source has an incoming edge and whose target has an outgoing edge."""
    edges = edges.filter(col("source") != col("target"))
    target_nodes, source_nodes = (
        edges.select(endpoint).distinct() for endpoint in ("target", "source")
    )
    with_predecessor = skew_safe_join(
        edges, target_nodes.toDF("source"), "source", "left_semi"
    )
    return skew_safe_join(
        with_predecessor, source_nodes.toDF("target"), "target", "left_semi"
    )


def _min_ancestor_and_descendant(
    edges: DataFrame, edge_count: int, seed: int
) -> DataFrame:
    """Return the lowest-hash ancestor and descendant of each `node`, counting the node itself as both.

    A single traversal covers both directions.
    """

    def orient_edges(is_forward: bool, from_col: str, to_col: str) -> DataFrame:
        endpoints = (
            struct(lit(is_forward).alias("down"), col(name).alias("node"))
            for name in (from_col, to_col)
        )
        return edges.select(*endpoints).toDF("source", "target")

    oriented_edges = orient_edges(True, "source", "target").union(
        orient_edges(False, "target", "source")
    )
    initial_label = struct(
        xxhash64(lit(seed), "walker.node").alias("rank"), "walker.node"
    )
    labels = (
        oriented_edges.select(explode(array("source", "target")).alias("walker"))
        .distinct()
        .withColumn("lowest", initial_label)
    )
    for hop_pairs, _ in _iter_k_hop_pairs(oriented_edges, 2 * edge_count):
        current_labels = labels.select("walker", "lowest")
        messages = skew_safe_join(
            hop_pairs, current_labels.toDF("source", "lowest"), "source", "inner"
        )
        min_labels = (
            current_labels.withColumn("is_new", lit(False))
            .union(messages.select("target", "lowest", lit(True)))
            .groupBy("walker")
            .agg(F.min(struct("lowest", "is_new")).alias("best"))
        )
        labels, updated_count = materialize_and_count(
            min_labels.select("walker", "best.*"), col("is_new")
        )
        if not updated_count:
            break
    is_forward = col("walker.down")
    min_label = col("lowest")
    agg_exprs = F.min(when(is_forward, min_label)).alias("above"), F.min(
        when(~is_forward, min_label)
    ).alias("below")
    return materialize(labels.groupBy("walker.node").agg(*agg_exprs))


def _two_hop_pairs(edges: DataFrame) -> DataFrame:
    first_hop = edges.withColumnRenamed("target", "via")
    second_hop = edges.withColumnRenamed("source", "via")
    return (
        skew_safe_join(first_hop, second_hop, "via", "inner")
        .select("source", "target")
        .distinct()
    )


def _count_two_hop_paths(edges: DataFrame) -> float:
    """Compute the row count of the join in `_two_hop_pairs` from node degrees, without running the join."""
    degrees = (
        edges.select(posexplode(array("source", "target")).alias("end", "node"))
        .groupBy("node")
        .agg(
            count_if(col("end") == 0).alias("outgoing"),
            count_if(col("end") == 1).alias("incoming"),
        )
    )
    return degrees.agg(
        zeroifnull(F.sum(col("incoming").cast("double") * col("outgoing")))
    ).first()[0]


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter(col("source") != col("target"))
        .select(
            least("source", "target").alias("source"),
            greatest("source", "target").alias("target"),
        )
        .distinct()
    )


def _min_hash_neighbour(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = [
        struct(xxhash64(lit(seed), endpoint).alias("rank"), col(endpoint).alias("node"))
        for endpoint in ("source", "target")
    ]
    return (
        edges.select(
            explode(array("source", "target")).alias("node"),
            least(*endpoints).alias("lower_end"),
        )
        .groupBy("node")
        .agg(F.min("lower_end")["node"].alias("component"))
    )


def _compose_component_mappings(later: DataFrame, earlier: DataFrame) -> DataFrame:
    joined = skew_safe_join(earlier, later.toDF("component", "final"), "component")
    return joined.select("node", coalesce("final", "component").alias("component"))
