"""Incrementally merge a batch into a range-partitioned table, at a cost that scales with the batch.

A merge first detects changes by looking up the batch's keys in the partitions they belong to. It then
rewrites only the partitions that contain a change. No other partition is read.

Existing rows whose keys are not in the batch are copied without a shuffle. A small batch's keys are
broadcast to the executors directly, and a large batch's keys are sent as a Bloom filter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, count, struct, when

from crewledger.operators.bloom import BloomFilter
from crewledger.operators.keyed import DELETED, INSERTED, UPDATED
from crewledger.session import MaterializedResult, materialize
from crewledger.sources.key_ranges import KeyRanges
from crewledger.sources.warehouse import Warehouse
from crewledger.table import Table

_ROWS_PER_TASK = 2_000_000

# Above this ratio of changed rows, affected ranges are fully shuffled, which reads them once and compacts their files.
_DENSE_CHANGE_RATIO = 0.25


def classify_change() -> Column:
    """Classify the change from `before` to `after` as an insert, update or delete; null if they are equal."""
    before, after = col("before"), col("after")
    change_type = (
        when(before.isNull(), INSERTED).when(after.isNull(), DELETED).otherwise(UPDATED)
    )
    return when(~before.eqNullSafe(after), change_type)


def join_existing_rows(store: Warehouse, table: Table, batch: DataFrame) -> DataFrame:
    """Add `before`, the existing row as a struct (null for a new key), to a batch with one row per key."""
    (key,) = table.key
    with store.update() as txn:
        batch, batch_stats = materialize(batch, lows=collect_set(txn.ranges(table).low))
        existing_df = txn.read_parts(table, map(str, batch_stats["lows"]))
    batch_keys = MaterializedResult(batch.select(key), batch_stats)
    if batch_keys.is_few:
        existing_df = existing_df.join(batch_keys.broadcast_if_few(), key, "left_semi")
    else:
        existing_df = BloomFilter.of(batch, key, batch_stats["rows"]).hits(
            existing_df, key
        )
    return batch.join(
        existing_df.select(key, struct(*table.columns).alias("before")), key, "left"
    )


def detect_changes(
    store: Warehouse,
    table: Table,
    batch: DataFrame,
    after: Column,
    /,
    **measures: Column,
) -> MaterializedResult:
    """Add `before`, `after` and `change` columns to a batch with one row per key.

    `after` computes the new row from the batch's columns and `before`; null deletes the row.
    The `changed` measure counts the keys where `before` and `after` differ.
    """
    joined_df = join_existing_rows(store, table, batch).withColumn(
        "after", after.cast(table.row_type)
    )
    return materialize(
        joined_df.withColumn("change", classify_change()),
        changed=count("change"),
        **measures,
    )


def apply_changes(
    store: Warehouse, table: Table, changes: MaterializedResult
) -> dict[str, int]:
    """Apply the output of `detect_changes`; return the table's total (`rows`) and `rewritten` row counts."""
    with store.update() as txn:
        if not txn.has(table):
            txn.create(table)
        rewritten_count = (
            _rewrite_affected_ranges(txn, txn.ranges(table), changes)
            if changes.measures["changed"]
            else 0
        )
        return {"rows": txn.ranges(table).rows, "rewritten": rewritten_count}


def _rewrite_affected_ranges(
    store: Warehouse, ranges: KeyRanges, changes: MaterializedResult
) -> int:
    table, (key,), changed_df = (
        ranges.table,
        ranges.table.key,
        changes.rows.filter("change is not null"),
    )
    row_deltas = dict(
        changed_df.groupBy(ranges.low).agg(count("after") - count("before")).collect()
    )
    affected_partitions = [str(lower_bound) for lower_bound in row_deltas]
    changed_count = changes.measures["changed"]
    output_count = sum(
        ranges.sizes[lower_bound] + delta for lower_bound, delta in row_deltas.items()
    )
    changed_keys = MaterializedResult(changed_df.select(key), {"rows": changed_count})
    existing_df = store.read_parts(table, affected_partitions)

    def merge_changes(df: DataFrame) -> DataFrame:
        unchanged_df = df.join(changed_keys.broadcast_if_few(), key, "left_anti")
        return unchanged_df.unionByName(
            changed_df.filter("after is not null").select("after.*")
        )

    def coalesce_if_partitioned(df: DataFrame) -> DataFrame:
        # Use fewer tasks so that an unshuffled range does not gain a small file on every merge.
        is_partitioned = store.parts(table).keys() >= set(affected_partitions)
        return (
            df.coalesce(max(len(affected_partitions), output_count // _ROWS_PER_TASK))
            if is_partitioned
            else df
        )

    if changed_keys.is_few or changed_count > _DENSE_CHANGE_RATIO * output_count:
        output_df = merge_changes(existing_df)
        updated_ranges = ranges.grown(row_deltas, output_df)
        output_df = (
            coalesce_if_partitioned(output_df)
            if changed_keys.is_few
            else updated_ranges.gathered(output_df)
        )
    else:
        bloom_filter = BloomFilter.of(changed_df, key, changed_count)
        passthrough_df = bloom_filter.misses(existing_df, key)
        merged_df = merge_changes(bloom_filter.hits(existing_df, key))
        updated_ranges = ranges.grown(row_deltas, passthrough_df.unionByName(merged_df))
        output_df = coalesce_if_partitioned(passthrough_df).unionByName(
            updated_ranges.gathered(merged_df)
        )
    return store.replace_ranges(
        updated_ranges, output_df, affected_partitions
    ).measures["rows"]
