"""Orchestrate the nightly run: every load and report in dependency order, resumable after an interruption.

A step's tables are committed atomically with its completion status, so a restarted run neither
repeats nor loses work. Independent steps run in parallel.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from crewledger import schemas
from crewledger.clock import DEFAULT_RUN_DATE
from crewledger.loads.alerts import sync_contract_alerts
from crewledger.loads.areas import sync_areas
from crewledger.loads.directory import DIRECTORY, directory_store, sync_directory
from crewledger.loads.employees import sync_employees
from crewledger.loads.incidents import sync_incidents
from crewledger.loads.job_history import sync_job_history
from crewledger.loads.payroll import replace_payroll_month
from crewledger.loads.reconcile import soft_delete_absent_employees
from crewledger.loads.replay import replay_dead_letters
from crewledger.loads.vacations import sync_vacations
from crewledger.operators.keyed import union_all
from crewledger.plans.catch_up import catch_up
from crewledger.plans.extraction import EMPLOYEES_FEED, PAYROLL_CHILE_FEED
from crewledger.reports import absence_kpis, organisation, pay
from crewledger.reports.cost_updates import update_employee_costs
from crewledger.session import run_in_parallel, enable_concurrent_writers
from crewledger.sources.feed_source import INCIDENT_FEEDS
from crewledger.sources.warehouse import Source, Warehouse, open_warehouse
from crewledger.table import Table

log = logging.getLogger(__name__)

DONE = "done"
FAILED = "failed"
BLOCKED = "blocked"
SKIPPED = "skipped"

_LOADED_TABLES = (
    schemas.AREAS,
    schemas.EMPLOYEES,
    schemas.VACATIONS,
    schemas.INCIDENTS,
    schemas.JOB_HISTORY,
    schemas.CONTRACT_ALERTS,
    schemas.SETTLEMENTS,
    schemas.SETTLEMENT_ITEMS,
)

# Tables whose initial state is read from the input.
INHERITED_TABLES = (*_LOADED_TABLES, schemas.DEAD_LETTERS)

TABLES = (
    *_LOADED_TABLES,
    absence_kpis.ABSENTEEISM_REPORT,
    absence_kpis.KPI_MONTHLY,
    absence_kpis.KPI_WEEKLY,
    pay.EMPLOYEE_COSTS,
    organisation.MANAGEMENT_HIERARCHY,
)


class Step(NamedTuple):
    """A job, the upstream steps and feed fetches it requires, and whether its last run is valid for the whole month."""

    name: str
    job: Callable[[SparkSession, Warehouse], object]
    needs: Sequence[str] = ()
    feeds: Sequence[str] = ()
    lasts_the_month: Callable[[Warehouse], bool] = lambda store: False


class RunFailedError(RuntimeError):
    """Raised when any step fails. Successful steps stay committed, and a rerun retries only the remaining ones."""


def _create_missing_tables(spark: SparkSession, store: Warehouse) -> None:
    for table in TABLES:
        if not store.has(table):
            store.create(table)


def _copy_unchanged_partitions(spark: SparkSession, store: Warehouse) -> None:
    """Copy the partitions that no step rewrote to the output, so that it no longer depends on the input."""
    run_in_parallel(
        spark, *(partial(store.take_over, table) for table in INHERITED_TABLES)
    )


def _payroll_was_reloaded(store: Warehouse) -> bool:
    """Return whether payroll was reloaded. A run without a valid extract is a no-op, so the next one must retry."""
    return store.note("replace_payroll_month", {}).get("reloaded", False)


def build_nightly_steps(run_date: date) -> list[Step]:
    """Build the steps of one nightly run in dependency order."""

    def with_run_date(job: Callable, **options: object) -> Callable:
        return partial(job, run_date=run_date, **options)

    def make_replay_job(table: Table) -> Callable:
        return with_run_date(
            replay_dead_letters, entities=[table.entity], skip_own=True
        )

    def with_catch_up(job: Callable, raw_table: Table) -> Callable:
        """Wrap `job` to load pending batches, including missed nights, or to read the raw table if there are none."""
        return lambda spark, store: catch_up(store, run_date, raw_table) or job(
            spark, store, run_date
        )

    final_load_steps = [
        "payroll",
        "replay_vacations",
        "replay_incidents",
        "job_history",
        "contract_alerts",
        "employee_costs",
    ]
    payroll_job = with_catch_up(replace_payroll_month, schemas.PAYROLL_FEED)
    return [
        Step("create_tables", _create_missing_tables),
        Step(
            "payroll",
            payroll_job,
            ["create_tables"],
            [PAYROLL_CHILE_FEED],
            _payroll_was_reloaded,
        ),
        Step("areas", with_run_date(sync_areas), ["create_tables"], ["areas"]),
        Step("replay_areas", make_replay_job(schemas.AREAS), ["areas"]),
        Step(
            "employees",
            with_catch_up(sync_employees, schemas.EMPLOYEE_FEED),
            ["replay_areas"],
            [EMPLOYEES_FEED],
        ),
        Step("soft_delete", with_run_date(soft_delete_absent_employees), ["employees"]),
        Step(
            "vacations", with_run_date(sync_vacations), ["create_tables"], ["vacations"]
        ),
        Step("replay_vacations", make_replay_job(schemas.VACATIONS), ["vacations"]),
        Step(
            "incidents",
            with_catch_up(sync_incidents, schemas.INCIDENT_FEED),
            ["soft_delete"],
            INCIDENT_FEEDS,
        ),
        Step("replay_incidents", make_replay_job(schemas.INCIDENTS), ["incidents"]),
        Step("job_history", with_run_date(sync_job_history), ["soft_delete"]),
        Step("contract_alerts", with_run_date(sync_contract_alerts), ["soft_delete"]),
        Step("directory", sync_directory, ["soft_delete"]),
        Step(
            "absenteeism_report",
            with_run_date(absence_kpis.refresh_absenteeism_report),
            ["replay_incidents"],
        ),
        Step(
            "kpi_monthly",
            with_run_date(absence_kpis.refresh_absence_kpi_monthly),
            ["replay_incidents"],
        ),
        Step(
            "kpi_weekly",
            with_run_date(absence_kpis.refresh_absence_kpi_weekly),
            ["replay_incidents"],
        ),
        Step("employee_costs", update_employee_costs, ["payroll", "soft_delete"]),
        Step(
            "management_hierarchy",
            organisation.refresh_management_hierarchy,
            ["soft_delete"],
        ),
        Step("take_over_history", _copy_unchanged_partitions, final_load_steps),
    ]


def _run_step(
    store: Warehouse, step: Step, run_date: date, needed: list[Future]
) -> dict:
    """Wait for the upstream steps, then run this step unless it is already done or blocked.

    A completed step becomes stale when any feed it depends on, directly or indirectly, is fetched again.
    """
    upstream_statuses = [future.result() for future in needed]
    fetches = {
        feed: fetch for feed in step.feeds if (fetch := store.note(f"fetch/{feed}"))
    }
    latest_fetch_id = max(
        [
            0,
            *(fetch["number"] for fetch in fetches.values()),
            *(upstream["fetch"] for upstream in upstream_statuses),
        ]
    )
    status_key = f"step/{step.name}"
    last_status = {"fetch": 0, **store.note(status_key, {})}
    period = f"{run_date:%Y-%m}" if step.lasts_the_month(store) else str(run_date)
    if (
        last_status.get("outcome") == DONE
        and last_status["run_date"].startswith(period)
        and last_status["fetch"] == latest_fetch_id
    ):
        return {**last_status, "outcome": SKIPPED}

    status = {
        "run_date": str(run_date),
        "outcome": BLOCKED,
        "error": None,
        "fetch": latest_fetch_id,
    }
    fetch_errors = {
        feed: fetch["error"]
        for feed, fetch in fetches.items()
        if fetch["run_date"] == str(run_date)
    }
    if errors := [
        f"fetching {feed} failed: {error}"
        for feed, error in fetch_errors.items()
        if error
    ]:
        status.update(outcome=FAILED, error="; ".join(errors))
    elif all(upstream["outcome"] in (DONE, SKIPPED) for upstream in upstream_statuses):
        try:
            with store.update() as txn:
                step.job(store.spark, txn)
                txn.set_note(status_key, {**status, "outcome": DONE})
            return {**status, "outcome": DONE}
        except Exception as error:
            log.exception("Step %s failed.", step.name)
            status.update(outcome=FAILED, error=f"{type(error).__name__}: {error}")
    store.set_note(status_key, status)
    return status


def run_steps(
    store: Warehouse, steps: Sequence[Step], run_date: date
) -> dict[str, dict]:
    """Run the steps not yet completed for `run_date` and return each step's run date, outcome and error."""
    log.info("Running %d steps for %s into %s", len(steps), run_date, store.output)
    futures: dict[str, Future] = {}
    with ThreadPoolExecutor(len(steps)) as pool:
        for step in steps:
            task = inheritable_thread_target(store.spark)(_run_step)
            futures[step.name] = pool.submit(
                task, store, step, run_date, [futures[name] for name in step.needs]
            )
    return {name: future.result() for name, future in futures.items()}


def daily_hr_run(
    spark: SparkSession, source: Source, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Run all nightly loads and reports and return the row count of each table.

    A failed step blocks only its downstream steps. `RunFailedError` is raised after the summary is logged.
    """
    store = open_warehouse(spark, source)
    enable_concurrent_writers(store.spark)
    statuses = run_steps(store, build_nightly_steps(run_date), run_date)
    summary = ", ".join(
        f"{name}: {status['outcome']}" for name, status in statuses.items()
    )
    log.info("Summary for %s: %s", run_date, summary)
    errors = [
        f"{name}: {status['error']}"
        for name, status in statuses.items()
        if status["error"]
    ]
    if errors:
        raise RunFailedError("\n".join([summary, *errors]))

    tables = {table.name: store.read(table) for table in TABLES}
    tables[DIRECTORY.name] = directory_store(store).read(DIRECTORY)
    return union_all(
        df.agg(lit(name).alias("table_name"), count("*").alias("row_count"))
        for name, df in tables.items()
    )
