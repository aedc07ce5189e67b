"""Exact totals over the distinct members of nested groups, without enumerating every group-member pair.

The naive approach joins each member to all of its ancestor groups. That works for a tree, but becomes
quadratic with cycles or large, widely shared groups. Instead, each strongly connected component is
first condensed into one group. Groups with multiple parents are hubs, and removing the edges into hubs
leaves a forest, whose pairs are enumerated. Across hubs, only equivalence classes are paired: groups with
the same nearest hubs below share a `group_kind`, and members with the same nearest hubs above share a `member_kind`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, coalesce, col, lit, struct, xxhash64

from fallow.operators.graphs import strongly_connected_components, transitive_closure
from fallow.operators.skew import skew_safe_join
from fallow.storage.scratch import materialize


def aggregate_nested_groups(
    edges: DataFrame, memberships: DataFrame, sum_cols: Sequence[str]
) -> DataFrame:
    """Sum `sum_cols` over the distinct members of each `group` that has a member at any depth.

    Args:
        edges: Edges from a parent group (`source`) to a direct child group (`target`).
        memberships: Direct (`group`, `member`) pairs, with the member's values for `sum_cols`.
        sum_cols: The columns to sum.
    """
    edges = materialize(edges)
    cycle_nodes = strongly_connected_components(edges).filter(
        col("node") != col("component")
    )

    def condense_cycles(df: DataFrame, column: str) -> DataFrame:
        joined = skew_safe_join(
            df, cycle_nodes.withColumnRenamed("node", column), column
        )
        return joined.withColumn(column, coalesce("component", column)).drop(
            "component"
        )

    dag_edges = condense_cycles(condense_cycles(edges, "source"), "target").filter(
        col("source") != col("target")
    )
    totals = materialize(
        _aggregate_acyclic_groups(
            materialize(dag_edges.distinct()),
            condense_cycles(memberships, "group"),
            sum_cols,
        )
    )
    cycle_totals = skew_safe_join(
        cycle_nodes,
        totals.withColumnRenamed("group", "component"),
        "component",
        "inner",
    )
    return totals.union(cycle_totals.select("node", *sum_cols))


def _aggregate_acyclic_groups(
    edges: DataFrame, memberships: DataFrame, sum_cols: Sequence[str]
) -> DataFrame:
    hubs = edges.groupBy("target").count().filter("count > 1").select("target")
    forest_closure = transitive_closure(
        skew_safe_join(edges, hubs, "target", "left_anti")
    )
    hub_edges = skew_safe_join(edges, hubs, "target", "left_semi").withColumnsRenamed(
        {"source": "group", "target": "hub"}
    )
    subtree_members = materialize(
        _propagate_to_ancestors(materialize(memberships), forest_closure)
    )
    nearest_hubs = materialize(_propagate_to_ancestors(hub_edges, forest_closure))

    def filter_to_hubs(df: DataFrame) -> DataFrame:
        return skew_safe_join(df, hubs.toDF("group"), "group", "left_semi")

    hub_members = filter_to_hubs(subtree_members).withColumnRenamed("group", "hub")
    members = materialize(
        hub_members.groupBy("member", *sum_cols).agg(
            _hub_set_digest().alias("member_kind")
        )
    )
    group_kinds = materialize(
        nearest_hubs.groupBy("group").agg(_hub_set_digest().alias("group_kind"))
    )
    member_kinds = members.select("member", "member_kind")

    hub_member_kinds = (
        skew_safe_join(hub_members, member_kinds, "member", "inner")
        .select(col("hub").alias("group"), "member_kind")
        .distinct()
    )
    hub_closure = transitive_closure(
        filter_to_hubs(nearest_hubs).withColumnsRenamed(
            {"group": "source", "hub": "target"}
        )
    )
    hub_group_kinds = (
        skew_safe_join(nearest_hubs, group_kinds, "group", "inner")
        .select(col("hub").alias("group"), "group_kind")
        .distinct()
    )
    reachable_kind_pairs = materialize(
        skew_safe_join(
            hub_group_kinds,
            _propagate_to_ancestors(hub_member_kinds, hub_closure),
            "group",
            "inner",
        )
        .drop("group")
        .distinct()
    )

    member_kind_totals = members.groupBy("member_kind").agg(*_sum_columns(sum_cols))
    group_kind_totals = (
        skew_safe_join(reachable_kind_pairs, member_kind_totals, "member_kind", "inner")
        .groupBy("group_kind")
        .agg(*_sum_columns(sum_cols))
    )
    totals_via_hubs = skew_safe_join(
        group_kinds, group_kind_totals, "group_kind", "inner"
    )
    members_with_kinds = skew_safe_join(
        skew_safe_join(subtree_members, member_kinds, "member"), group_kinds, "group"
    )
    subtree_only_members = skew_safe_join(
        members_with_kinds,
        reachable_kind_pairs,
        ["member_kind", "group_kind"],
        "left_anti",
    )
    partial_totals = totals_via_hubs.select("group", *sum_cols).union(
        subtree_only_members.select("group", *sum_cols)
    )
    return partial_totals.groupBy("group").agg(*_sum_columns(sum_cols))


def _propagate_to_ancestors(df: DataFrame, closure: DataFrame) -> DataFrame:
    """Return each `group`'s rows plus a copy for each of its ancestor groups, deduplicated."""
    ancestor_rows = skew_safe_join(
        df.withColumnRenamed("group", "target"), closure, "target", "inner"
    )
    return df.unionByName(
        ancestor_rows.drop("target").withColumnRenamed("source", "group")
    ).distinct()


def _hub_set_digest() -> Column:
    """Aggregate a set of hubs into a 128-bit digest, to avoid collecting the whole set into one row."""
    return struct(
        *(bit_xor(xxhash64(lit(half), "hub")).alias(half) for half in ("high", "low"))
    )


def _sum_columns(columns: Sequence[str]) -> list[Column]:
    return [F.sum(column).alias(column) for column in columns]
