"""Load the landed batches that are still pending, for instance after a failed nightly run."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from crewledger.clock import DEFAULT_RUN_DATE
from crewledger.loads.employees import load_employees
from crewledger.loads.incidents import MAX_BATCHES, load_incidents
from crewledger.loads.payroll import replace_months, get_latest_successful_extracts
from crewledger.loads.payroll_parts import InputPartitions, count_rows
from crewledger.loads.reconcile import soft_delete_missing_employees
from crewledger.schemas import (
    EMPLOYEE_FEED,
    INCIDENT_FEED,
    PAYROLL_FEED,
    SETTLEMENT_ITEMS,
    SETTLEMENTS,
)
from crewledger.session import run_in_parallel, create_small_df
from crewledger.sources.landing import (
    get_batch_statuses,
    land_feeds,
    load_backlog,
    load_pending_batches,
)
from crewledger.sources.warehouse import Source, Warehouse, open_warehouse
from crewledger.table import Table

_BATCH_SUMMARY_SCHEMA = "entity string, batch_date date, records bigint, table_rows bigint, line_rows bigint"


def _load_snapshot(store: Warehouse, snapshot: DataFrame, run_date: date) -> dict:
    load_employees(store, snapshot, run_date)
    soft_delete_missing_employees(store, snapshot, run_date)
    return store.note("sync_employees")


def _load_incidents(store: Warehouse, feed: DataFrame, run_date: date) -> dict:
    load_incidents(store, feed, run_date)
    return store.note("sync_incidents")


def _load_payroll(
    store: Warehouse,
    feed: DataFrame,
    run_date: date,
    input_parts: InputPartitions | None = None,
) -> dict:
    input_parts = {} if input_parts is None else input_parts
    extracts = get_latest_successful_extracts(feed)
    if any(extracts.values()):
        replace_months(store, feed, extracts, run_date, input_parts)
    header_count, line_count = (
        count_rows(store, table, input_parts)
        for table in (SETTLEMENTS, SETTLEMENT_ITEMS)
    )
    return {"rows": header_count, "line_rows": line_count}


# Batch loader for each raw table. Each returns its metrics, with the target table's row count as `rows`.
BATCH_LOADERS = {
    EMPLOYEE_FEED.name: _load_snapshot,
    INCIDENT_FEED.name: _load_incidents,
    PAYROLL_FEED.name: _load_payroll,
}


def catch_up(store: Warehouse, run_date: date, *feeds: Table) -> list[str]:
    """Load the pending batches of the given raw tables, one table at a time, and return the batch dates."""

    def load_incident_batches(
        txn: Warehouse, df: DataFrame, batch_dates: list[date]
    ) -> dict[str, dict]:
        return load_incidents(txn, df, run_date, batch_dates).measures

    loaded_dates = []
    for feed in feeds:
        if feed.name == INCIDENT_FEED.name:
            loaded_dates += load_backlog(
                store, feed, load_incident_batches, MAX_BATCHES
            )
        shared_kwargs = {"input_parts": {}} if feed.name == PAYROLL_FEED.name else {}
        loaded_dates += load_pending_batches(
            store,
            feed,
            partial(BATCH_LOADERS[feed.name], run_date=run_date, **shared_kwargs),
        )
    return loaded_dates


def load_landed_batches(
    spark: SparkSession, source: Source, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Land the raw feeds and load every pending batch, oldest first and employees before incidents.

    Returns every batch, including those from earlier runs, with its `records` and its tables' row counts
    just after the load. A failed load blocks only its downstream loads; its error is raised at the end.
    """
    store = open_warehouse(spark, source)
    land_feeds(store, run_date)
    run_in_parallel(
        spark,
        partial(catch_up, store, run_date, EMPLOYEE_FEED, INCIDENT_FEED),
        partial(catch_up, store, run_date, PAYROLL_FEED),
    )
    batch_summaries = [
        (
            feed.name,
            date.fromisoformat(batch_date),
            status["records"],
            status["rows"],
            status.get("line_rows"),
        )
        for feed in (EMPLOYEE_FEED, INCIDENT_FEED, PAYROLL_FEED)
        for batch_date, status in get_batch_statuses(store, feed).items()
    ]
    return create_small_df(spark, _BATCH_SUMMARY_SCHEMA, batch_summaries)
