"""Detect and soft-delete employees missing from the source, guarding against truncated snapshots."""

from __future__ import annotations

import logging
from datetime import date
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    format_string,
    lit,
    sort_array,
    struct,
    when,
)

from crewledger.clock import DEFAULT_RUN_DATE, run_timestamp
from crewledger.functions.text import national_id_key
from crewledger.operators.keyed import lookup
from crewledger.operators.staff import DELETED
from crewledger.schemas import EMPLOYEE_FEED, EMPLOYEES
from crewledger.session import run_in_parallel, materialize
from crewledger.sources.warehouse import (
    Source,
    Warehouse,
    read_tables,
    open_transaction,
)

log = logging.getLogger(__name__)

MAX_MISSING_RATIO = 0.30


class ReconciliationResult(NamedTuple):
    """The `live` and `absent` row counts, whether the safety check `blocked` deletion, and the rows to delete."""

    live: int
    absent: int
    blocked: bool
    deleted: DataFrame


def reconcile_employees(
    employees: DataFrame, snapshot: DataFrame, max_share: float = MAX_MISSING_RATIO
) -> ReconciliationResult:
    """Find non-deleted employees that match the snapshot on neither `id` nor `rut`.

    Rehires get a new id, so a match on RUT also prevents deletion. Deletion is blocked if the
    snapshot is empty or is missing more than `max_share` of the non-deleted employees.
    """
    live_df = employees.filter(col("status") != DELETED).select("id", "rut")
    unmatched_by_id = lookup(live_df, snapshot.select("id").distinct(), "id", "anti")
    snapshot_ruts = snapshot.select(national_id_key("rut").alias("rut_key")).distinct()
    unmatched_df = lookup(
        unmatched_by_id.withColumn("rut_key", national_id_key("rut")),
        snapshot_ruts,
        "rut_key",
        "anti",
    )
    (missing_df, metrics), live_count, is_empty = run_in_parallel(
        employees.sparkSession,
        lambda: materialize(unmatched_df.drop("rut_key")),
        live_df.count,
        snapshot.isEmpty,
    )
    is_blocked = is_empty or metrics["rows"] > Fraction(str(max_share)) * live_count
    return ReconciliationResult(
        live_count,
        metrics["rows"],
        is_blocked,
        missing_df.limit(0) if is_blocked else missing_df,
    )


def soft_delete_missing_employees(
    store: Warehouse,
    snapshot: DataFrame,
    run_date: date,
    max_share: float = MAX_MISSING_RATIO,
) -> DataFrame:
    """Soft-delete employees missing from the snapshot; return the table with a `marked` flag.

    The write is skipped if there are no rows to delete.
    """
    employees = store.read(EMPLOYEES)
    result = reconcile_employees(employees, snapshot, max_share)
    if result.blocked:
        log.warning(
            "The snapshot lacks %d of %d live employees; deleting nobody.",
            result.absent,
            result.live,
        )
    store.report(
        "soft_delete_absent_employees",
        live=result.live,
        absent=result.absent,
        blocked=result.blocked,
    )
    if result.blocked or not result.absent:
        return employees.withColumn("marked", lit(False))
    flagged_df = employees.join(
        result.deleted.select("id", lit(True).alias("marked")), "id", "left"
    )
    is_marked = col("marked").isNotNull()
    updates = {
        "status": when(is_marked, DELETED).otherwise(col("status")),
        "updated_at": when(is_marked, run_timestamp(run_date)).otherwise(
            col("updated_at")
        ),
        "marked": is_marked,
    }
    return store.replace(EMPLOYEES, flagged_df.withColumns(updates)).rows


def soft_delete_absent_employees(
    spark: SparkSession,
    source: Source,
    run_date: date = DEFAULT_RUN_DATE,
    max_share: float = MAX_MISSING_RATIO,
) -> DataFrame:
    """Soft-delete employees no longer in the source; `marked` flags the rows deleted by this run."""
    with open_transaction(spark, source) as store:
        employees = soft_delete_missing_employees(
            store, store.read(EMPLOYEE_FEED), run_date, max_share
        )
    return employees.select("id", "rut", "status", "updated_at", "marked")


def deletion_digest(
    spark: SparkSession,
    source: Source,
    listed: int = 50,
    max_share: float = MAX_MISSING_RATIO,
) -> DataFrame:
    """Return a one-row summary for a deletion notification, without sending it or modifying any data."""
    result = reconcile_employees(
        *read_tables(spark, source, EMPLOYEES, EMPLOYEE_FEED), max_share
    )
    deleted_count = lit(0 if result.blocked else result.absent).cast("bigint")
    detail_line = format_string("id=%s rut=%s", "id", coalesce("rut", lit("None")))
    detail_lines = sort_array(collect_list(struct("id", detail_line.alias("line"))))[
        "line"
    ]
    return (
        result.deleted.orderBy("id")
        .limit(listed)
        .agg(
            lit(result.live).cast("bigint").alias("live"),
            lit(result.absent).cast("bigint").alias("absent"),
            lit(result.blocked).alias("blocked"),
            deleted_count.alias("deleted"),
            array_join(detail_lines, "\n").alias("detail"),
            (deleted_count - count("*")).alias("not_listed"),
        )
    )
