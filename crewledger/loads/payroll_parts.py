"""Delete a payroll month's existing rows before a reload, without scanning the full history.

A month's old payslips can be in any partition, because they may be legacy rows or have arrived in
another month's extract. Each written partition therefore has statistics (row count, ids and months)
that are used for partition pruning. Partitions without statistics are scanned on their key columns
only. The same applies to partitions still in the input, which are scanned once per run.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    lit,
    struct,
    when,
)

from crewledger.functions.totals import total
from crewledger.operators.keyed import lookup
from crewledger.schemas import SETTLEMENT_ITEMS, SETTLEMENTS
from crewledger.session import run_in_parallel
from crewledger.sources.warehouse import Warehouse
from crewledger.table import Table

PartitionStats = dict[str, dict]

# Per table, the partitions still in the input after the last reload, with their statistics and date and id ranges.
# Passed between reloads within a run but never persisted, since another run may have a different input.
InputPartitions = dict[str, list[Row]]

# The date column used to partition each table's legacy rows.
_PARTITION_DATE_COLUMNS = {
    SETTLEMENTS.name: "pay_period",
    SETTLEMENT_ITEMS.name: "create_at",
}


class DeletionResult(NamedTuple):
    """The number of rows deleted from a table for a reload, and the highest remaining id."""

    removed: int
    last_id: int


def _payslip_month_key() -> Column:
    return when(
        col("anio").between(1, 9999) & col("mes").between(1, 12),
        col("anio") * 100 + col("mes"),
    )


def summary(
    table: Table, condition: Column, weight_column: str | None = None
) -> Column:
    """Aggregate the row count, max id, payslip id range and (for headers) months of rows matching `condition`.

    For pre-aggregated input, `weight_column` holds the number of source rows each row represents.
    """
    aggregates = {
        "rows": (
            total(weight_column, condition) if weight_column else count_if(condition)
        ),
        "last_id": F.max(when(condition, col("id"))),
        "low": F.min(when(condition, col("liquidacion_id"))),
        "high": F.max(when(condition, col("liquidacion_id"))),
    }
    if table is SETTLEMENTS:
        aggregates["months"] = collect_set(when(condition, _payslip_month_key()))
    return struct(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    ).alias("summary")


def _load_partition_stats(store: Warehouse, table: Table) -> PartitionStats:
    """Load saved statistics. They are keyed by path, so another job rewriting a partition invalidates its entry."""
    stats_by_path = store.note(f"summaries/{table.name}", {})
    return {
        partition: stats_by_path[path]
        for partition, path in store.parts(table).items()
        if path in stats_by_path
    }


def save_partition_stats(
    store: Warehouse, table: Table, partition_stats: PartitionStats
) -> None:
    """Persist statistics for the current version of the given partitions."""
    merged_stats = _load_partition_stats(store, table) | partition_stats
    paths = store.parts(table)
    store.set_note(
        f"summaries/{table.name}",
        {
            paths[partition]: merged_stats[partition]
            for partition in merged_stats
            if partition in paths
        },
    )


def _get_partition_stats(
    store: Warehouse, table: Table, input_parts: InputPartitions
) -> PartitionStats:
    input_stats = {
        partition.part: partition.summary.asDict()
        for partition in input_parts.get(table.name, [])
    }
    return input_stats | _load_partition_stats(store, table)


def _read_pruned_partitions(
    store: Warehouse, table: Table, partitions: Sequence[Row]
) -> DataFrame:
    """Read the given partitions. Date and id predicates let the scan skip most of the input; partition names do not."""
    partition_date = col(_PARTITION_DATE_COLUMNS[table.name])
    in_date_range = partition_date.isNull()
    in_id_range = col("id").isNull()
    for partition in partitions:
        in_date_range |= partition_date.between(partition.first, partition.last)
        in_id_range |= col("id").between(partition.first_id, partition.last_id)
    return store.read_parts(table, [partition.part for partition in partitions]).filter(
        in_date_range & in_id_range
    )


def _read_remaining_partitions(
    store: Warehouse,
    table: Table,
    skipped_stats: PartitionStats,
    input_parts: InputPartitions,
) -> DataFrame:
    """Read all written and input partitions except those in `skipped_stats`."""
    if table.name not in input_parts:
        return store.read_without(table, skipped_stats)
    written_df = store.read_parts(
        table,
        [
            partition
            for partition in store.parts(table)
            if partition not in skipped_stats
        ],
    )
    remaining_inputs = [
        partition
        for partition in input_parts[table.name]
        if partition.part not in skipped_stats
    ]
    return written_df.unionByName(
        _read_pruned_partitions(store, table, remaining_inputs)
    )


def count_rows(store: Warehouse, table: Table, input_parts: InputPartitions) -> int:
    """Count the rows of a payroll table, scanning only partitions without statistics."""
    partition_stats = _get_partition_stats(store, table, input_parts)
    return (
        sum(stats["rows"] for stats in partition_stats.values())
        + _read_remaining_partitions(store, table, partition_stats, input_parts).count()
    )


def _aggregate_by_payslip(table: Table, df: DataFrame) -> DataFrame:
    """Aggregate by payslip, day and partition: count (`rows`), id range (`first_id`, `id`), dates (`first`, `last`)."""
    date_column = _PARTITION_DATE_COLUMNS[table.name]
    if table is SETTLEMENTS:
        return df.withColumns(
            {
                "rows": lit(1),
                "first_id": col("id"),
                "first": col(date_column),
                "last": col(date_column),
            }
        )
    by_payslip = df.groupBy(
        "liquidacion_id", "load_period", col(date_column).cast("date").alias("filed_on")
    )
    id_bounds = F.min("id").alias("first_id"), F.max("id").alias("id")
    date_bounds = F.min(date_column).alias("first"), F.max(date_column).alias("last")
    return by_payslip.agg(
        count("*").alias("rows"), *id_bounds, *date_bounds
    ).withColumnRenamed("filed_on", date_column)


def _delete_reloaded_rows(
    store: Warehouse,
    table: Table,
    months: Sequence[date],
    skipped_stats: PartitionStats,
    flag_for_deletion: Callable[[DataFrame], DataFrame],
    input_parts: InputPartitions,
) -> DeletionResult:
    """Rewrite partitions to drop rows flagged as `due`. The partitions of `months` are left for the load to overwrite."""
    target_partitions = [str(month) for month in months]
    scanned_df = _read_remaining_partitions(store, table, skipped_stats, input_parts)
    payslips = flag_for_deletion(_aggregate_by_payslip(table, scanned_df)).withColumn(
        "part", table.part
    )
    by_partition = payslips.withColumn(
        "goes", col("due") | col("part").isin(target_partitions)
    ).groupBy("part")
    is_removed = col("goes")
    date_bounds = F.min("first").cast("string").alias("first"), F.max("last").cast(
        "string"
    ).alias("last")
    id_bounds = F.min("first_id").alias("first_id"), F.max("id").alias("last_id")
    scanned_partitions = by_partition.agg(
        total("rows", is_removed).alias("removed"),
        summary(table, ~is_removed, "rows"),
        *date_bounds,
        *id_bounds,
    ).collect()

    if affected_partitions := [
        partition
        for partition in scanned_partitions
        if partition.removed and partition.part not in target_partitions
    ]:
        retained_df = flag_for_deletion(
            _read_pruned_partitions(store, table, affected_partitions)
        ).filter("not due")
        store.replace_parts(
            table,
            retained_df.drop("due"),
            [partition.part for partition in affected_partitions],
        )

    replaced_partitions = {
        *target_partitions,
        *store.parts(table),
        *(partition.part for partition in affected_partitions),
    }
    skipped_inputs = [
        partition
        for partition in input_parts.get(table.name, [])
        if partition.part in skipped_stats
    ]
    input_parts[table.name] = [
        partition
        for partition in skipped_inputs + scanned_partitions
        if partition.part not in replaced_partitions
    ]

    all_stats = skipped_stats | {
        partition.part: partition.summary.asDict() for partition in scanned_partitions
    }
    retained_stats = {
        partition: stats
        for partition, stats in all_stats.items()
        if partition not in target_partitions
    }
    save_partition_stats(store, table, retained_stats)
    removed_count = sum(partition.removed for partition in scanned_partitions) + sum(
        skipped_stats[partition]["rows"]
        for partition in target_partitions
        if partition in skipped_stats
    )
    return DeletionResult(
        removed_count,
        max(
            (stats["last_id"] for stats in retained_stats.values() if stats["rows"]),
            default=0,
        ),
    )


def clear_months(
    store: Warehouse,
    extracts: Mapping[date, date],
    input_parts: InputPartitions | None = None,
) -> list[DeletionResult]:
    """Delete the headers whose payslip month is being loaded, and their lines; return a result for each table.

    Reloading the same extract only replaces the rows it loaded, so reruns are idempotent.
    `input_parts` is updated in place for the next reload.
    """
    input_parts = {} if input_parts is None else input_parts
    months = list(extracts)
    month_keys = {month.year * 100 + month.month for month in extracts}
    loaded_extracts = store.note("payroll_extracts", {})
    store.set_note(
        "payroll_extracts",
        loaded_extracts
        | {str(month): str(batch_date) for month, batch_date in extracts.items()},
    )
    rerun_partitions = [
        str(month)
        for month, batch_date in extracts.items()
        if loaded_extracts.get(str(month)) == str(batch_date)
    ]

    def flag_headers(df: DataFrame) -> DataFrame:
        return df.withColumn(
            "due", coalesce(_payslip_month_key().isin(list(month_keys)), lit(False))
        )

    def flag_lines(df: DataFrame) -> DataFrame:
        return lookup(df, ids_to_delete.distinct(), "liquidacion_id").fillna(
            False, ["due"]
        )

    header_stats = _get_partition_stats(store, SETTLEMENTS, input_parts)
    header_stats = {
        partition: stats
        for partition, stats in header_stats.items()
        if month_keys.isdisjoint(stats["months"])
    }
    flagged_headers = flag_headers(
        _read_remaining_partitions(store, SETTLEMENTS, header_stats, input_parts)
    )
    headers_to_delete = flagged_headers.filter(
        col("due") & ~SETTLEMENTS.part.isin(rerun_partitions)
    )
    ids_to_delete = headers_to_delete.select("liquidacion_id", "due")

    if line_stats := _get_partition_stats(store, SETTLEMENT_ITEMS, input_parts):
        range_checks = [
            bool_or(col("liquidacion_id").between(stats["low"], stats["high"]))
            for stats in line_stats.values()
        ]
        match_flags = ids_to_delete.agg(array(*range_checks)).first()[0]
        line_stats = {
            partition: stats
            for (partition, stats), may_match in zip(line_stats.items(), match_flags)
            if not may_match
        }
    return run_in_parallel(
        store.spark,
        lambda: _delete_reloaded_rows(
            store, SETTLEMENTS, months, header_stats, flag_headers, input_parts
        ),
        lambda: _delete_reloaded_rows(
            store, SETTLEMENT_ITEMS, months, line_stats, flag_lines, input_parts
        ),
    )
