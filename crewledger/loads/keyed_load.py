"""Load steps shared by all keyed tables: validate, dead-letter invalid records, merge and write."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, lit, struct, when

from crewledger.clock import run_timestamp
from crewledger.loads.changes import detect_changes, apply_changes
from crewledger.operators.keyed import (
    INSERTED,
    KEPT,
    UPDATED,
    action_counts,
    get_latest_records,
    upsert,
)
from crewledger.operators.validation import cast_and_validate, is_valid
from crewledger.schemas import AUDIT_COLUMNS
from crewledger.session import MaterializedResult, run_in_parallel, materialize
from crewledger.sources.dead_letters import file_dead_letters
from crewledger.sources.warehouse import Warehouse
from crewledger.table import Table


def get_source_columns(table: Table) -> list[str]:
    """Return the columns supplied by the source, excluding the audit columns set by the load."""
    return [name for name in table.columns if name not in AUDIT_COLUMNS]


def _prepare_upsert_batch(
    table: Table, records: DataFrame, order_by: Sequence[str], run_date: date
) -> tuple[DataFrame, list[str]]:
    """Return the latest record per key with audit columns added, and the columns to preserve on update."""
    source_columns = [name for name in table.columns if name in records.columns]
    audit_columns = [name for name in table.columns if name not in source_columns]
    if order_by:
        records = get_latest_records(
            records.select(*source_columns, *order_by), table.key, order_by
        )
    batch_df = records.select(
        *source_columns,
        *(run_timestamp(run_date).alias(name) for name in audit_columns),
    )
    return batch_df, [name for name in audit_columns if name == "created_at"]


def upsert_with_audit_columns(
    stored_df: DataFrame,
    table: Table,
    records: DataFrame,
    order_by: Sequence[str],
    run_date: date,
) -> DataFrame:
    """Upsert the latest record per key by `order_by`, which may be empty if the keys are already unique.

    Table columns missing from the records are treated as audit columns and set to the run timestamp,
    except that an existing `created_at` is preserved.
    """
    batch_df, preserved_columns = _prepare_upsert_batch(
        table, records, order_by, run_date
    )
    return upsert(stored_df, batch_df, table.key, preserved_columns).select(
        *table.columns, "action"
    )


def merge_into(
    store: Warehouse,
    table: Table,
    records: DataFrame,
    order_by: Sequence[str],
    run_date: date,
) -> MaterializedResult:
    """Upsert typed records with audit columns and write them; return the table with `action`, and counts per action.

    For a table partitioned by key range, only the changed ranges are rewritten. The other tables come
    from full nightly snapshots, so they are overwritten entirely.
    """
    if not table.range_rows:
        merged_df = upsert_with_audit_columns(
            store.read_or_empty(table), table, records, order_by, run_date
        )
        return store.replace(table, merged_df, **action_counts())

    batch_df, preserved_columns = _prepare_upsert_batch(
        table, records, order_by, run_date
    )
    is_new = col("before").isNull()
    column_exprs = {name: col(name) for name in table.columns}
    column_exprs |= {
        name: when(is_new, col(name)).otherwise(col("before")[name]).alias(name)
        for name in preserved_columns
    }
    changes = detect_changes(
        store, table, batch_df, struct(*column_exprs.values()), new=count_if(is_new)
    )
    counts = {
        INSERTED: changes.measures["new"],
        UPDATED: changes.measures["rows"] - changes.measures["new"],
    }
    write_metrics = apply_changes(store, table, changes)
    actions_df = changes.rows.select(
        *table.key, when(is_new, INSERTED).otherwise(UPDATED).alias("action")
    )
    return MaterializedResult(
        store.read(table)
        .join(actions_df, list(table.key), "left")
        .fillna(KEPT, ["action"]),
        write_metrics | counts,
    )


def save_validated_batch(
    store: Warehouse, table: Table, validated_df: DataFrame, /, **metrics: Column
) -> MaterializedResult:
    """Materialize a validated batch, concurrently range-partitioning the table if it still needs key ranges."""
    tasks = [
        lambda: materialize(validated_df, **metrics),
        lambda: table.range_rows and store.ranges(table),
    ]
    return run_in_parallel(store.spark, *tasks)[0]


def _empty_merge_result(store: Warehouse, table: Table) -> MaterializedResult:
    """Return the result of merging an empty batch, without rewriting the table."""
    if not store.has(table):
        store.create(table)
    stored_df = store.read(table)
    return MaterializedResult(
        stored_df.withColumn("action", lit(KEPT)),
        {"rows": stored_df.count(), **dict.fromkeys(action_counts(), 0)},
    )


def load_records(
    store: Warehouse,
    table: Table,
    records: DataFrame,
    order_by: Sequence[str],
    run_date: date,
    skip: Column | None = None,
    **metrics: Column,
) -> MaterializedResult:
    """Validate raw records against the table schema, merge the valid ones and dead-letter the rest.

    Validation runs before deduplication, so an invalid version does not displace an earlier valid
    one. Records matching `skip` are only counted. `metrics` are aggregated over all records.
    """
    skip = lit(False) if skip is None else skip
    excluded_counts = {
        "skipped": count_if(skip),
        "rejected": count_if(~skip & ~is_valid()),
    }
    validated_df, counts = save_validated_batch(
        store, table, cast_and_validate(records, table), **excluded_counts, **metrics
    )
    candidates_df = validated_df.filter(~skip)
    if counts["rows"] > counts["skipped"] + counts["rejected"]:
        write_tasks = [
            lambda: merge_into(
                store, table, candidates_df.filter(is_valid()), order_by, run_date
            )
        ]
    else:
        write_tasks = [lambda: _empty_merge_result(store, table)]
    if counts["rejected"]:
        write_tasks.append(
            lambda: file_dead_letters(store, candidates_df, table, run_date)
        )
    merged_df, merge_metrics = run_in_parallel(store.spark, *write_tasks)[0]
    return MaterializedResult(
        merged_df, {"received": counts.pop("rows"), **counts, **merge_metrics}
    )
