"""Traversals of graphs of arbitrary depth.

Directed `edges` always have the non-null columns `node` and `ahead` (the parent), with at most one row
per node, as in a reporting hierarchy. Traversals use pointer jumping, so a chain of length n takes
about log(n) iterations. Each iteration is materialized to truncate its lineage.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_union,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    least,
    lit,
    nullif,
    posexplode,
    shiftright,
    size,
    struct,
    when,
)

from crewledger.operators.keyed import lookup, union_all
from crewledger.operators.ordering import (
    BLOCK_BITS,
    add_running_aggregates,
    running_max,
    running_sum,
)
from crewledger.session import materialize

# Each iteration multiplies the distance covered by this value plus one.
_JUMPS_PER_PASS = 5


def _pointer_jump(
    active_nodes: DataFrame,
    state: DataFrame,
    build_updates: Callable[[Column], dict[str, Column]],
    how: str = "left",
) -> DataFrame:
    """Update each active node from the `state` row it points to, `_JUMPS_PER_PASS` times."""
    parent_state = state.select(
        col("node").alias("ahead"), struct(*state.columns).alias("_next")
    )
    updates = build_updates(col("_next"))
    for _ in range(_JUMPS_PER_PASS):
        active_nodes = (
            lookup(active_nodes, parent_state, "ahead", how)
            .withColumns(updates)
            .drop("_next")
        )
    return active_nodes


def filter_internal_edges(edges: DataFrame) -> DataFrame:
    """Return the edges whose source node also has an incoming edge."""
    return edges.join(
        edges.select(col("ahead").alias("node")).distinct(), "node", "left_semi"
    )


def find_roots(edges: DataFrame) -> DataFrame:
    """Return each `node` with its root (`end`) and distance to it (`steps`), omitting nodes that reach a cycle."""

    def build_updates(parent: Column) -> dict[str, Column]:
        return {
            "ahead": coalesce(parent["ahead"], "ahead"),
            "steps": col("steps") + coalesce(parent["steps"], lit(0)),
            "ended": coalesce(parent["ended"], lit(True)),
        }

    state = edges.withColumns({"steps": lit(1).cast("bigint"), "ended": lit(False)})
    prev_ended_count = 0
    while True:
        advanced = _pointer_jump(state.filter(~col("ended")), state, build_updates)
        state, counts = materialize(
            advanced.unionByName(state.filter("ended")), ended=count_if("ended")
        )
        if counts["ended"] in (counts["rows"], prev_ended_count):
            return state.filter("ended").select(
                "node", col("ahead").alias("end"), "steps"
            )
        prev_ended_count = counts["ended"]


def build_paths(edges: DataFrame) -> DataFrame:
    """Return each `node` with its `path`: the node, then its ancestors until the root or a repeated node."""

    def build_updates(parent: Column) -> dict[str, Column]:
        merged_path = array_union("path", parent["path"])
        is_acyclic = size(merged_path) == size("path") + size(parent["path"]) - 1
        return {
            "path": coalesce(merged_path, "path"),
            "ahead": when(is_acyclic, parent["ahead"]),
        }

    state = edges.withColumn("path", array_distinct(array("node", "ahead")))
    state = state.withColumn("ahead", nullif("ahead", "node"))
    while True:
        advanced = _pointer_jump(
            state.filter("ahead is not null"), state, build_updates
        )
        state, counts = materialize(
            advanced.unionByName(state.filter("ahead is null")), walking=count("ahead")
        )
        if not counts["walking"]:
            return state.select("node", "path")


def propagate_to_ancestors(rows: DataFrame, edges: DataFrame) -> DataFrame:
    """Explode each row into one per ancestor, starting at its parent (`ahead`), adding `ancestor` and `depth`.

    Only internal nodes are traversed; leaves, which make up most of a hierarchy, need a single join.
    """
    parent_paths = build_paths(filter_internal_edges(edges)).withColumnRenamed(
        "node", "ahead"
    )
    path = coalesce("path", array("ahead"))
    exploded = lookup(rows, parent_paths, "ahead").select(
        *rows.columns, posexplode(path).alias("depth", "ancestor")
    )
    return exploded.withColumn("depth", col("depth") + 1)


def find_cycle_members(edges: DataFrame) -> DataFrame:
    """Return each `node` on a cycle, with the cycle's minimum node as `loop_id`.

    Nodes that reach a root are dropped. The remaining pointers are all on cycles once further jumps
    stop merging them, and the minimum node has converged once a jump leaves it unchanged.
    """

    def build_updates(parent: Column) -> dict[str, Column]:
        return {
            "ahead": parent["ahead"],
            "lowest": least("lowest", parent["lowest"]),
            "behind": col("ahead"),
            "loop_id": parent["lowest"],
            "changed": ~col("loop_id").eqNullSafe(parent["lowest"]),
        }

    state = filter_internal_edges(edges).withColumn("lowest", col("node"))
    prev_row_count = None
    while True:
        advanced = _pointer_jump(
            state.withColumn("loop_id", col("lowest")), state, build_updates, "inner"
        )
        advanced, counts = materialize(advanced, changed=count_if("changed"))
        is_stable = counts["rows"] in (0, prev_row_count) and not counts["changed"]
        if (
            is_stable
            and advanced.agg(
                count_distinct("ahead") == count_distinct("behind")
            ).first()[0]
        ):
            return advanced.select(col("behind").alias("node"), "loop_id").distinct()
        state = advanced.select("node", "ahead", "lowest")
        prev_row_count = counts["rows"]


def _aggregate_acyclic_descendants(
    edges: DataFrame, value_cols: Sequence[str]
) -> DataFrame:
    """Compute `aggregate_descendants` for an acyclic graph. Each iteration doubles the depth covered."""
    sums = [F.sum(name).alias(name) for name in value_cols]
    state = edges.groupBy(col("ahead").alias("node")).agg(
        *sums, lit(1).cast("bigint").alias("levels")
    )
    state = state.join(edges.select("node", "ahead"), "node", "left")
    depth = 1
    while True:
        state, counts = materialize(state, walking=count("ahead"))
        if not counts["walking"]:
            return state.drop("ahead")
        propagated = state.filter("ahead is not null").selectExpr(
            "ahead as node", *value_cols, f"levels + {depth} as levels"
        )
        advanced = lookup(
            state, state.selectExpr("node as ahead", "ahead as further"), "ahead"
        ).drop("ahead")
        state = union_all([advanced, propagated]).groupBy("node")
        state = state.agg(
            *sums, F.max("levels").alias("levels"), F.max("further").alias("ahead")
        )
        depth = 2 * depth


def aggregate_descendants(edges: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """For each `node` with descendants, sum their `value_cols` and return their maximum depth as `levels`.

    `value_cols` are non-null columns of `edges`. Every iteration holds one row per node. A cycle is broken
    at its minimum node; each member then adds the subtree totals of the members before and after it.
    """
    cycles, counts = materialize(find_cycle_members(edges.select("node", "ahead")))
    tree_totals = _aggregate_acyclic_descendants(
        edges.join(cycles, "node", "left_anti"), value_cols
    )
    if not counts["rows"]:
        return tree_totals

    cycle_edges = edges.join(cycles, "node")
    positions = find_roots(
        cycle_edges.filter("node != loop_id").select("node", "ahead")
    ).select("node", "steps")
    subtrees = union_all([cycle_edges, tree_totals.join(cycles, "node")]).groupBy(
        "loop_id", "node"
    )
    subtrees = subtrees.agg(
        *(F.sum(name).alias(name) for name in value_cols),
        F.max("levels").alias("levels"),
    )
    cycle_nodes = materialize(
        subtrees.join(positions, "node", "left").fillna(0, ["levels", "steps"])
    ).rows
    cycle_nodes = lookup(
        cycle_nodes,
        cycle_nodes.groupBy("loop_id").agg(count("*").alias("loop_size")),
        "loop_id",
    )

    def aggregate_preceding(order: Column, wrap_offset: Column) -> DataFrame:
        running_sums = {name: running_sum(col(name)) for name in value_cols}
        max_depth = running_max(col("steps") + col("levels"))
        preceding = add_running_aggregates(
            cycle_nodes,
            ["loop_id"],
            [order],
            [shiftright(order, BLOCK_BITS)],
            **running_sums,
            levels=max_depth,
        )
        return preceding.select(
            "node",
            *value_cols,
            (col("levels") - col("steps") + wrap_offset).alias("levels"),
        )

    partial_totals = union_all(
        [
            tree_totals,
            aggregate_preceding(-col("steps"), lit(0)),
            aggregate_preceding(col("steps"), col("loop_size")),
        ]
    )
    grouped = partial_totals.filter("levels is not null").groupBy("node")
    return grouped.agg(
        *(F.sum(name).alias(name) for name in value_cols),
        F.max("levels").alias("levels"),
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` of the undirected edges (`a`, `b`) to the minimum node of its `component`.

    The minimum nodes themselves are omitted. Each iteration contracts every node into its minimum
    neighbour, which at least halves the graph every two iterations.
    """

    def relabel(rows: DataFrame, col_name: str, roots: DataFrame) -> DataFrame:
        joined = lookup(
            rows, roots.select(col("node").alias(col_name), "end"), col_name
        )
        return joined.withColumn(col_name, coalesce("end", col_name)).drop("end")

    components = edges.select(
        col("a").alias("node"), col("b").alias("component")
    ).limit(0)
    while True:
        oriented_edges = edges.select(
            greatest("a", "b").alias("a"), least("a", "b").alias("b")
        )
        edges, counts = materialize(
            oriented_edges.filter(col("a") != col("b")).distinct()
        )
        if not counts["rows"]:
            return components
        roots = find_roots(
            edges.groupBy(col("a").alias("node")).agg(F.min("b").alias("ahead"))
        )
        # Deduplicate between relabels: a high-degree node's edges become identical once one endpoint is
        # relabelled, and would compress too well for Spark to split the skewed partition.
        edges = relabel(relabel(edges, "a", roots).distinct(), "b", roots)
        components = relabel(components, "component", roots).unionByName(
            roots.select("node", col("end").alias("component"))
        )
