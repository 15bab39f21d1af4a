"""Incrementally refresh the stored cost report, recomputing only the rows affected by loads.

Partition folders are immutable, so the report records which payslip header folders it was built from.
Rows in replaced folders get a weight of -1 and rows in new folders +1. Rows with a nonzero net weight
identify the employees and months to re-aggregate. Staff changes only update the dimension columns.

Changes are detected from stored state rather than load notifications, so a refresh also catches up on
any missed refreshes.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, collect_set, lit, struct, when

from crewledger.clock import DEFAULT_RUN_DATE
from crewledger.loads.employees import sync_employees
from crewledger.loads.payroll import replace_payroll_month
from crewledger.operators.keyed import (
    DELETED,
    INSERTED,
    KEPT,
    UPDATED,
    lookup,
    union_all,
)
from crewledger.reports.pay import EMPLOYEE_COSTS, monthly_pay, get_org_assignments
from crewledger.schemas import AREAS, EMPLOYEES, PAYSLIP_MEASURES, SETTLEMENTS
from crewledger.session import MaterializedResult, run_in_parallel, materialize
from crewledger.sources import files
from crewledger.sources.warehouse import (
    Source,
    Warehouse,
    open_warehouse,
    open_transaction,
)
from crewledger.table import Table

_KEY_COLUMNS = list(EMPLOYEE_COSTS.key)
_DIMENSION_COLUMNS = ["empresa", "subarea", "area", "centro_costo", "cargo"]
_HEADER_COLUMNS = ["id", "load_period", "created_at", *_KEY_COLUMNS, *PAYSLIP_MEASURES]
_BASELINE_STATE_KEY = "basis/employee_costs"

MONTHLY_COSTS = replace(EMPLOYEE_COSTS, filed_by="pay_period")

# State tables: the report's current dimension values, and totals excluded until they match an employee.
COST_DIMENSIONS = Table(
    "cost_placements",
    [*map(EMPLOYEE_COSTS.field, ["employee_id", *_DIMENSION_COLUMNS])],
)
UNMATCHED_PAY = Table(
    "unplaced_pay",
    [field for field in EMPLOYEE_COSTS.fields if field.name not in _DIMENSION_COLUMNS],
)


def _headers(store: Warehouse, folders: Collection[str]) -> DataFrame:
    reader = store.spark.read.schema(SETTLEMENTS.ddl)
    headers = reader.parquet(*folders) if folders else SETTLEMENTS.empty(store.spark)
    return headers.filter("pay_period is not null").select(_HEADER_COLUMNS)


def _get_months_by_folder(
    store: Warehouse, cached_months: dict[str, list[str]]
) -> dict[str, list[str]]:
    """Map each current header folder to its pay periods, scanning only folders missing from `cached_months`."""
    folders = store.parts(SETTLEMENTS)
    new_headers = _headers(store, set(folders.values()) - cached_months.keys())
    months_by_partition = dict(
        new_headers.groupBy(SETTLEMENTS.part)
        .agg(collect_set(col("pay_period").cast("string")))
        .collect()
    )
    return {
        folder: cached_months.get(folder)
        or sorted(months_by_partition.get(partition, []))
        for partition, folder in folders.items()
    }


def _find_changed_keys(old: DataFrame, new: DataFrame, *keys: str) -> DataFrame:
    """Return the distinct `keys` of rows whose occurrence count differs between `old` and `new`."""
    signed_rows = old.withColumn("sign", lit(-1)).unionByName(
        new.withColumn("sign", lit(1))
    )
    return (
        signed_rows.groupBy(*old.columns)
        .agg(F.sum("sign").alias("net"))
        .filter("net != 0")
        .select(*keys)
        .distinct()
    )


def _join_dimensions(
    totals: DataFrame, dimensions: DataFrame
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Join totals to employee dimensions and return the report rows, the unmatched totals and the months in either."""
    joined = totals.join(
        dimensions.withColumn("is_known", lit(True)), "employee_id", "left"
    )
    df, metrics = materialize(
        joined.hint("rebalance", "pay_period"), months=collect_set(MONTHLY_COSTS.part)
    )
    matched = df.filter("is_known")
    unmatched = df.filter("is_known is null")
    return (
        matched.select(MONTHLY_COSTS.columns),
        unmatched.select(UNMATCHED_PAY.columns),
        metrics["months"],
    )


def _run_full_refresh(store: Warehouse, dimensions: DataFrame) -> MaterializedResult:
    report, unmatched, months = _join_dimensions(
        monthly_pay(store.read(SETTLEMENTS)), dimensions
    )
    (written_df, write_metrics), *_ = run_in_parallel(
        store.spark,
        lambda: store.replace(MONTHLY_COSTS, report),
        lambda: store.replace(UNMATCHED_PAY, unmatched),
        lambda: store.replace(COST_DIMENSIONS, dimensions),
    )
    return MaterializedResult(
        written_df.select(_KEY_COLUMNS),
        {
            "rebuilt": True,
            "totalled": write_metrics["rows"],
            "moved": 0,
            "months": len(months),
        },
    )


def _run_incremental_refresh(
    store: Warehouse,
    dimensions: DataFrame,
    old: dict[str, list[str]],
    new: dict[str, list[str]],
) -> MaterializedResult:
    header_diff = _find_changed_keys(
        _headers(store, old.keys() - new.keys()),
        _headers(store, new.keys() - old.keys()),
        *_KEY_COLUMNS,
    )
    changed_keys, changed_employees = run_in_parallel(
        store.spark,
        lambda: materialize(header_diff, months=collect_set("pay_period")),
        lambda: materialize(
            _find_changed_keys(store.read(COST_DIMENSIONS), dimensions, "employee_id")
        ),
    )
    metrics = {
        "rebuilt": False,
        "totalled": changed_keys.measures["rows"],
        "moved": changed_employees.measures["rows"],
    }
    if not metrics["totalled"] and not metrics["moved"]:
        return MaterializedResult(changed_keys.rows, {**metrics, "months": 0})

    def filter_unchanged_totals(df: DataFrame, employee_join_type: str) -> DataFrame:
        return df.join(
            changed_employees.broadcast_if_few(), "employee_id", employee_join_type
        ).join(changed_keys.broadcast_if_few(), _KEY_COLUMNS, "anti")

    changed_months = changed_keys.measures["months"]
    folders_to_scan = [
        folder
        for folder, months in new.items()
        if not set(months).isdisjoint(map(str, changed_months))
    ]
    headers = _headers(store, folders_to_scan).filter(
        col("pay_period").isin(changed_months)
    )
    affected_totals = [
        monthly_pay(
            lookup(headers, changed_keys.broadcast_if_few(), _KEY_COLUMNS, "semi")
        )
    ]
    if metrics["moved"]:
        stored_totals = (
            store.read(MONTHLY_COSTS)
            .drop(*_DIMENSION_COLUMNS)
            .unionByName(store.read(UNMATCHED_PAY))
        )
        affected_totals.append(filter_unchanged_totals(stored_totals, "semi"))
    report, unmatched, months = _join_dimensions(union_all(affected_totals), dimensions)

    months = sorted({*months, *map(str, changed_months)})
    report = filter_unchanged_totals(
        store.read_parts(MONTHLY_COSTS, months), "anti"
    ).unionByName(report)
    unmatched = filter_unchanged_totals(store.read(UNMATCHED_PAY), "anti").unionByName(
        unmatched
    )
    run_in_parallel(
        store.spark,
        lambda: store.replace_parts(
            MONTHLY_COSTS, report.hint("rebalance", "pay_period"), months
        ),
        lambda: store.replace(UNMATCHED_PAY, unmatched),
        lambda: metrics["moved"] and store.replace(COST_DIMENSIONS, dimensions),
    )
    return MaterializedResult(changed_keys.rows, {**metrics, "months": len(months)})


def update_employee_costs(spark: SparkSession, source: Source) -> DataFrame:
    """Atomically update the stored cost report and return the re-aggregated (employee, month) keys.

    Falls back to a full rebuild on the first run, after a separate full refresh has overwritten the
    report, or if header folders it was built from have been deleted from disk.
    """
    with open_transaction(spark, source) as store:
        store.take_over(SETTLEMENTS)
        baseline = store.note(_BASELINE_STATE_KEY, {"headers": {}, "report": None})
        old = baseline["headers"]
        new = _get_months_by_folder(store, baseline["headers"])
        dimensions = get_org_assignments(
            store.read(EMPLOYEES), store.read(AREAS)
        ).select(COST_DIMENSIONS.columns)
        replaced_folders_exist = all(
            files.exists(spark, folder) for folder in old.keys() - new.keys()
        )
        is_incremental = replaced_folders_exist and baseline["report"] == store.parts(
            MONTHLY_COSTS
        )
        recomputed_keys, metrics = (
            _run_incremental_refresh(store, dimensions, old, new)
            if is_incremental
            else _run_full_refresh(store, dimensions)
        )
        store.set_note(
            _BASELINE_STATE_KEY, {"headers": new, "report": store.parts(MONTHLY_COSTS)}
        )
        store.report("update_employee_costs", **metrics)
        return recomputed_keys


def maintain_employee_costs(
    spark: SparkSession, source: Source, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Reload last month's payroll and sync employees, updating the cost report after each load.

    Returns every row present in the report before or after, with its latest values and `change` type. A row is
    `updated` if the reload added or removed one of its payslips, or if one of its dimension values changed.
    """

    def read_snapshot(alias: str) -> DataFrame:
        return store.read(EMPLOYEE_COSTS).select(
            *_KEY_COLUMNS, struct(*value_columns).alias(alias)
        )

    store = open_warehouse(spark, source)
    value_columns = [
        name for name in EMPLOYEE_COSTS.columns if name not in _KEY_COLUMNS
    ]
    update_employee_costs(spark, store)
    initial_snapshot = read_snapshot("before")
    replace_payroll_month(spark, store, run_date)
    reloaded_keys = update_employee_costs(spark, store).withColumn(
        "reloaded", lit(True)
    )
    sync_employees(spark, store, run_date)
    update_employee_costs(spark, store)

    before, after = col("before"), col("after")
    old_dimensions, new_dimensions = (
        array(*(row[name] for name in _DIMENSION_COLUMNS)) for row in (before, after)
    )
    is_updated = col("reloaded").isNotNull() | (old_dimensions != new_dimensions)
    change_type = (
        when(before.isNull(), INSERTED)
        .when(after.isNull(), DELETED)
        .when(is_updated, UPDATED)
        .otherwise(KEPT)
    )
    joined = initial_snapshot.join(read_snapshot("after"), _KEY_COLUMNS, "full").join(
        reloaded_keys, _KEY_COLUMNS, "left"
    )
    return joined.select(
        *_KEY_COLUMNS,
        change_type.alias("change"),
        *(coalesce(after, before)[name].alias(name) for name in value_columns),
    )
