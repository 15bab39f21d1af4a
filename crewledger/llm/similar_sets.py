"""Cluster sets by exact Jaccard similarity without an all-pairs comparison within each group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    explode_outer,
    expr,
    greatest,
    lit,
    posexplode,
    size,
    sort_array,
    stack,
    struct,
    xxhash64,
)

from crewledger.llm.parity_screen import find_candidate_pairs, find_hot_buckets
from crewledger.operators.keyed import lookup, union_all
from crewledger.session import MaterializedResult, materialize

# Prevents rounding error from dropping a pair that is exactly at the threshold.
_EPSILON = 1e-9
_ROWS_PER_TASK = 500_000
_CANDIDATE_CONDITION = (
    "class_id != other.class_id and size <= other.room and other.size <= room"
)


def saved(
    df: DataFrame, estimated_rows: int, /, **metrics: Column
) -> MaterializedResult:
    """Coalesce and materialize `df`, sizing partitions by the estimated narrow rows processed and the core count.

    Candidates are a small fraction of a corpus and would otherwise produce a nearly empty file per shuffle partition.
    """
    n_partitions = max(
        estimated_rows // _ROWS_PER_TASK,
        df.sparkSession.sparkContext.defaultParallelism,
    )
    return materialize(df.coalesce(n_partitions), **metrics)


def _follow_edges(df: DataFrame, edges: MaterializedResult, node_col: str) -> DataFrame:
    """Advance `node_col` one hop along `edges` (`a` to `b`), leaving nodes without an outgoing edge unchanged."""
    joined = lookup(df, edges.broadcast_if_few().toDF(node_col, "_ahead"), node_col)
    return joined.withColumn(node_col, coalesce("_ahead", node_col)).drop("_ahead")


def _with_bucket_key(entries: DataFrame, bucket_flag: Column) -> DataFrame:
    return entries.select(
        xxhash64("unit", bucket_flag).alias("meeting"),
        "node",
        "class_id",
        "size",
        "room",
    )


def connected_components(links: DataFrame) -> MaterializedResult:
    """Rewrite the edges (`a`, `b`) until each `a` has a single edge, to the minimum node of its component.

    Each iteration advances both endpoints of every edge two hops along minimum-neighbour pointers and
    connects each node to its new position. This at least halves path lengths per aggregation and never
    collects a node's adjacency list.
    """
    estimated_rows = None
    while True:
        edges = links.filter("a != b").selectExpr(
            "greatest(a, b) as a", "least(a, b) as b"
        )
        edges = saved(edges, estimated_rows) if estimated_rows else materialize(edges)
        if not (estimated_rows := 2 * edges.measures["rows"]):
            return edges
        endpoints = edges.rows.select(
            stack(lit(2), "a", "b", "b", lit(None)).alias("node", "lower")
        )
        is_unconverged = (F.min("lower") != F.max("lower")) | (
            count("lower") < count("*")
        )
        nodes = endpoints.groupBy("node").agg(
            F.min("lower").alias("lowest"), is_unconverged.alias("unsettled")
        )
        nodes, counts = saved(
            nodes.filter("lowest is not null"),
            estimated_rows,
            unsettled=count_if("unsettled"),
        )
        parents = MaterializedResult(
            nodes.selectExpr("node as a", "lowest as b"), counts
        )
        if not counts["unsettled"]:
            return parents
        links = edges.rows
        for endpoint in ("a", "a", "b", "b"):
            links = _follow_edges(links, parents, endpoint)
        links = links.unionByName(_follow_edges(parents.rows, parents, "b"))


class SimilarityClusters:
    """Incremental clustering of the `node`s in `sets`, each with an array of distinct elements in `units`."""

    def __init__(self, sets: DataFrame, threshold: float):
        self.sets, metrics = materialize(sets, units=F.sum(size("units")))
        self.n_units = metrics["units"] or 0
        self.threshold = threshold - _EPSILON
        self._moved: MaterializedResult | None = None
        self._links: list[DataFrame] = []

    def label(
        self, df: DataFrame, node_col: str = "node", output_col: str = "class_id"
    ) -> DataFrame:
        """Set `output_col` to the cluster id of `node_col`, which is the minimum node in its cluster."""
        df = df.withColumn(output_col, col(node_col))
        return df if self._moved is None else _follow_edges(df, self._moved, output_col)

    def links(self) -> DataFrame:
        """Return every link found, in both directions, as `node`, `partner` and `similarity`."""
        endpoints = stack(lit(2), "a", "b", "b", "a").alias("node", "partner")
        return union_all(self._links).select(endpoints, "similarity")

    def link(self, pairs: DataFrame) -> None:
        """Compare the pairs (`a`, `b`) and merge the clusters of similar ones. `b` may be heavily skewed."""
        pairs = pairs.filter("a != b").distinct()
        for side in ("a", "b"):
            pairs = lookup(pairs, self.sets.toDF(side, f"units_{side}"), side, "inner")
        total_size = size("units_a") + size("units_b")
        similarity = total_size / size(array_union("units_a", "units_b")) - 1
        # The generator blocks filter pushdown, which would make Spark compute the similarity twice.
        scored = pairs.select(
            "a", "b", explode_outer(array(similarity)).alias("similarity")
        )
        links = saved(
            scored.filter(col("similarity") >= self.threshold), self.n_units
        ).rows
        self._links.append(links)
        # Merge only the cluster ids, then relabel their existing members in a single hop.
        merged = connected_components(self.label(self.label(links, "a", "a"), "b", "b"))
        if self._moved is None:
            self._moved = merged
        elif merged.measures["rows"]:
            self._moved = materialize(
                _follow_edges(self._moved.rows, merged, "b").unionByName(merged.rows)
            )

    def link_all_among(self, nodes: DataFrame) -> None:
        """Find all cross-cluster links among `nodes`, which has the columns `node` and `class_id`.

        This uses prefix filtering: two similar sets must share one of their rarest elements. For each
        such element, all sets are first compared with the most central one (the hub), which merges a
        group of near duplicates in linear time. Only sets left outside the hub's cluster are paired with
        the others, and only if they pass the size filter. In hot buckets, such as those produced by
        templated texts, `parity_screen` selects the candidate pairs.
        """
        nodes = saved(nodes, self.n_units)
        if not nodes.measures["rows"]:
            return
        entries = saved(
            self._rarest_units(self.sets.join(nodes.broadcast_if_few(), "node")),
            self.n_units,
        ).rows
        # The smaller set of a similar pair always has a size bound (`room`) of at least its own size.
        is_indexable = col("room") >= col("size")
        best_hub = F.max(
            struct(expr("room / size as slack"), "node", "class_id", "size", "room")
        ).alias("other")
        hubs = saved(
            entries.filter(is_indexable).groupBy("unit").agg(best_hub), self.n_units
        )
        if not hubs.measures["rows"]:
            return
        entries = lookup(entries, hubs.broadcast_if_few(), "unit", "inner").filter(
            "node != other.node"
        )
        self.link(
            entries.filter(_CANDIDATE_CONDITION).selectExpr(
                "node as a", "other.node as b"
            )
        )

        entries = entries.withColumn("hub", col("other.node")).drop("other")
        is_outside = col("class_id") != col("hub")
        entries, metrics = materialize(
            self.label(self.label(entries), "hub", "hub"), outside=count_if(is_outside)
        )
        if not metrics["outside"]:
            return
        # Indexed sets outside the hub's cluster join to all sets; those inside, only to non-indexable sets outside it.
        indexed = _with_bucket_key(entries.filter(is_indexable), is_outside)
        probes = _with_bucket_key(entries, lit(True))
        probes = probes.unionByName(
            _with_bucket_key(entries.filter(is_outside & ~is_indexable), lit(False))
        )
        self.link(
            self._possible_pairs(indexed, probes).selectExpr(
                "greatest(a, b) as a", "least(a, b) as b"
            )
        )

    def _possible_pairs(self, indexed: DataFrame, probes: DataFrame) -> DataFrame:
        """Return same-bucket candidate pairs (indexed `a`, probe `b`), filtered by size or, in hot buckets, bitmaps."""
        hot_buckets = saved(find_hot_buckets(indexed, probes), self.n_units)
        cold_sides = [
            lookup(side, hot_buckets.broadcast_if_few(), "meeting", "anti")
            for side in (indexed, probes)
        ]
        other = struct("node", "class_id", "size", "room").alias("other")
        pairs = (
            cold_sides[0]
            .join(cold_sides[1].select("meeting", other), "meeting")
            .filter(_CANDIDATE_CONDITION)
        )
        pairs = pairs.selectExpr("node as a", "other.node as b")
        if not hot_buckets.measures["rows"]:
            return pairs
        return pairs.unionByName(
            find_candidate_pairs(
                indexed, probes, hot_buckets.rows, self.sets, self.threshold
            )
        )

    def _rarest_units(self, sets: DataFrame) -> DataFrame:
        """Return each set's prefix: the elements that could be its first overlap with a match in another cluster.

        Elements are sorted by ascending document frequency. `room` is the size of the largest set that
        could still reach the threshold using the elements from that position on. A passage shared by many
        sets sorts last, so it only generates candidates among sets that contain little else.
        """
        set_cols = ["node", "class_id", "size"]
        units = sets.withColumn("size", size("units")).select(
            *set_cols, explode("units").alias("unit")
        )
        cross_cluster = (F.min("class_id") != F.max("class_id")).alias("crosses")
        shared = (
            units.groupBy("unit")
            .agg(count("*").alias("n_sets"), cross_cluster)
            .filter("crosses")
            .drop("crosses")
        )
        by_freq = sort_array(collect_list(struct("n_sets", "unit")))["unit"].alias(
            "shared"
        )
        ordered = (
            lookup(units, shared, "unit", "inner")
            .groupBy(*set_cols)
            .agg(by_freq, count("*").alias("n_shared"))
        )

        prefix_len = greatest(
            col("n_shared") - ceil(col("size") * self.threshold) + 1, lit(0)
        ).cast("int")
        prefixes = ordered.select(
            *set_cols,
            "n_shared",
            posexplode(F.slice("shared", 1, prefix_len)).alias("nth", "unit"),
        )
        max_match_size = expr("n_shared - nth") * (
            (1 + self.threshold) / self.threshold
        ) - col("size")
        return prefixes.select("unit", *set_cols, max_match_size.alias("room"))
