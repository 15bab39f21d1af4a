"""Ingest feeds from the paginated source into their target tables in one resumable run: fetch, land, load.

A *step* is one feed on one night. Its status is committed atomically with its landed pages, and again
with its load, so a restart never repeats a completed fetch or load.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from crewledger import schemas
from crewledger.clock import DEFAULT_RUN_DATE, month_series
from crewledger.functions.totals import total
from crewledger.loads import peru
from crewledger.loads.areas import load_areas
from crewledger.loads.employees import load_employees
from crewledger.loads.payroll import FIRST_MONTH, replace_months
from crewledger.loads.recruitment import SELECTION_PROCESSES, load_recruitment
from crewledger.loads.vacations import load_vacations
from crewledger.plans.catch_up import BATCH_LOADERS
from crewledger.plans.extraction import EMPLOYEES_FEED, PAYROLL_CHILE_FEED, unpack_pages
from crewledger.session import (
    MaterializedResult,
    run_in_parallel,
    materialize,
    create_small_df,
)
from crewledger.sources.feed_source import INCIDENT_FEEDS
from crewledger.sources.fetch import (
    Api,
    land_pages,
    read_landed_pages,
    resolve_api,
    summarize_landed_pages,
)
from crewledger.sources.pages import parse_page_bodies
from crewledger.sources.warehouse import (
    Source,
    Warehouse,
    open_warehouse,
    open_transaction,
)
from crewledger.table import Table

log = logging.getLogger(__name__)

LOADED = "loaded"
EMPTY = "empty"
FAILED = "failed"

_STEP_SUMMARY_SCHEMA = "feed string, batch_date date, outcome string, records long, inserted long, updated long, table_rows long"

_LoadFunction = Callable[[Warehouse, DataFrame, date], Mapping]


class _LoadTarget(NamedTuple):
    """A feed's target table and the function that loads its landed pages and returns load metrics.

    `load_some` is the fallback used while an extract is missing, for loads that assume a full snapshot.
    """

    table: Table
    load: _LoadFunction
    load_some: _LoadFunction | None = None


def _make_page_target(
    table: Table, load: Callable[[Warehouse, DataFrame, date], MaterializedResult]
) -> _LoadTarget:
    return _LoadTarget(
        table,
        lambda store, pages, night: load(
            store, parse_page_bodies(pages), night
        ).measures,
    )


def _make_raw_table_target(table: Table, raw_table: Table) -> _LoadTarget:
    load = BATCH_LOADERS[raw_table.name]
    return _LoadTarget(
        table,
        lambda store, pages, night: load(
            store, materialize(unpack_pages(pages, raw_table)).rows, night
        ),
    )


def _load_partial_employee_snapshot(
    store: Warehouse, pages: DataFrame, night: date
) -> Mapping:
    """Load a snapshot that lacks a source account, without soft-deleting the employees missing from it."""
    load_employees(
        store, materialize(unpack_pages(pages, schemas.EMPLOYEE_FEED)).rows, night
    )
    return store.note("sync_employees")


# Within a chain, each feed depends on the ones before it. Chains run in parallel.
_LOAD_CHAINS = (
    {
        "areas": _make_page_target(schemas.AREAS, load_areas),
        EMPLOYEES_FEED: _make_raw_table_target(
            schemas.EMPLOYEES, schemas.EMPLOYEE_FEED
        )._replace(load_some=_load_partial_employee_snapshot),
        **dict.fromkeys(
            INCIDENT_FEEDS,
            _make_raw_table_target(schemas.INCIDENTS, schemas.INCIDENT_FEED),
        ),
    },
    {"vacations": _make_page_target(schemas.VACATIONS, load_vacations)},
    {"recruitment": _make_page_target(SELECTION_PROCESSES, load_recruitment)},
    {
        "areas_peru": _make_page_target(
            peru.AREAS_PERU, partial(load_areas, table=peru.AREAS_PERU)
        ),
        "employees_peru": _make_page_target(
            peru.EMPLOYEES_PERU, peru.load_peru_employees
        ),
    },
)
FEEDS = tuple(feed for chain in _LOAD_CHAINS for feed in chain)

_PAYROLL_TABLES = {
    PAYROLL_CHILE_FEED: (schemas.SETTLEMENTS, schemas.SETTLEMENT_ITEMS),
    peru.PAYROLL_PERU_FEED: (peru.SETTLEMENTS_PERU, peru.SETTLEMENT_ITEMS_PERU),
}


def get_feed_steps(store: Warehouse, feed: str) -> dict[str, dict]:
    """Return a feed's step statuses by night: the fetch summary, any fetch `error`, and whether the load is `pending`."""
    return store.note(f"feed/{feed}", {})


def _update_step_status(
    store: Warehouse, feed: str, night: date | str, **changes: object
) -> None:
    steps = get_feed_steps(store, feed)
    store.set_note(
        f"feed/{feed}", steps | {str(night): steps.get(str(night), {}) | changes}
    )


def _fetch_and_land(
    store: Warehouse, api: Api, token: str | None, feeds: Sequence[str], run_date: date
) -> None:
    """Fetch and land new or failed steps. If a step's pages change, mark it and the feed's later steps as pending."""
    source = resolve_api(store, api, token)
    known_steps = {feed: get_feed_steps(store, feed) for feed in feeds}
    steps_to_fetch = [
        (feed, night)
        for feed, night in source.nights(run_date)
        if feed in known_steps
        and (
            str(night) not in known_steps[feed]
            or known_steps[feed][str(night)]["error"]
        )
    ]
    if not steps_to_fetch:
        return
    with store.update() as txn:
        fetch_result = source.fetch_nights(txn, steps_to_fetch)
        land_pages(txn, fetch_result)
        for (feed, night), summary in summarize_landed_pages(
            txn, fetch_result, steps_to_fetch
        ).items():
            _update_step_status(txn, feed, night, **summary)
            if summary["digest"] != known_steps[feed].get(str(night), {}).get(
                "digest", "none yet"
            ):
                for step_night in get_feed_steps(txn, feed):
                    if step_night >= str(night):
                        _update_step_status(txn, feed, step_night, pending=True)


def _load_step(store: Warehouse, feed: str, target: _LoadTarget, night: date) -> None:
    step = get_feed_steps(store, feed)[str(night)]
    with store.update() as txn:
        if not txn.has(target.table):
            txn.create(target.table)
        if step["records"]:
            load = (
                target.load_some if step["error"] and target.load_some else target.load
            )
            metrics = load(txn, read_landed_pages(txn, [feed], night), night)
        else:
            metrics = {
                "inserted": 0,
                "updated": 0,
                "rows": txn.read(target.table).count(),
            }
        # Rows inserted by an earlier load of this step now show up as updates, so count them as inserts.
        previously_inserted = min(step.get("inserted", 0), metrics["updated"])
        counts = {
            "inserted": metrics["inserted"] + previously_inserted,
            "updated": metrics["updated"] - previously_inserted,
        }
        _update_step_status(
            txn,
            feed,
            night,
            pending=False,
            load_error=None,
            rows=metrics["rows"],
            **counts,
        )


def _load_chain(store: Warehouse, chain: Mapping[str, _LoadTarget]) -> None:
    pending_steps = [
        (night, feed)
        for feed in chain
        for night, step in get_feed_steps(store, feed).items()
        if step["pending"]
    ]
    for night, feed in sorted(pending_steps, key=lambda step: step[0]):
        try:
            _load_step(store, feed, chain[feed], date.fromisoformat(night))
        except Exception as error:
            _update_step_status(
                store, feed, night, load_error=f"{type(error).__name__}: {error}"
            )
            raise


def _record_nightly_statuses(store: Warehouse) -> None:
    errors_by_night: dict[str, dict] = {}
    for feed in FEEDS:
        for night, step in get_feed_steps(store, feed).items():
            error = step["error"] or step.get("load_error")
            errors_by_night.setdefault(night, {}).update({feed: error} if error else {})
    statuses = {
        night: {"outcome": FAILED if feed_errors else LOADED, "errors": feed_errors}
        for night, feed_errors in errors_by_night.items()
    }
    store.set_note("nights", statuses)
    if any(errors_by_night.values()):
        log.warning(
            "Some steps failed: %s",
            {
                night: feed_errors
                for night, feed_errors in errors_by_night.items()
                if feed_errors
            },
        )


def _get_step_outcome(error: str | None, record_count: int) -> str:
    return FAILED if error else LOADED if record_count else EMPTY


def fetch_land_and_load(
    spark: SparkSession,
    source: Source,
    api: Api = None,
    token: str | None = None,
    feeds: Sequence[str] = FEEDS,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Ingest the `feeds` available in the source, night by night, and return a summary of every step so far.

    A step is `failed` until all of its extracts are complete, although the complete ones are still loaded;
    a rerun fetches it again. Each summary row has the number of landed `records`, the keys `inserted` and
    `updated`, and the table's row count after the load. The `nights` note stores each night's outcome and
    errors. A load that raises stays pending and blocks only its downstream steps.
    """
    if unknown_feeds := set(feeds) - set(FEEDS):
        raise ValueError(f"No load is known for {sorted(unknown_feeds)}.")
    store = open_warehouse(spark, source)
    _fetch_and_land(store, api, token, feeds, run_date)
    chains = [
        {feed: target for feed, target in chain.items() if feed in feeds}
        for chain in _LOAD_CHAINS
    ]
    try:
        run_in_parallel(
            spark, *(partial(_load_chain, store, chain) for chain in chains)
        )
    finally:
        _record_nightly_statuses(store)
    summary_rows = [
        (
            feed,
            date.fromisoformat(night),
            _get_step_outcome(step["error"], step["records"]),
        )
        + tuple(step[name] for name in ("records", "inserted", "updated", "rows"))
        for feed in feeds
        for night, step in get_feed_steps(store, feed).items()
    ]
    return create_small_df(spark, _STEP_SUMMARY_SCHEMA, summary_rows)


def backfill_from_source(
    spark: SparkSession,
    source: Source,
    api: Api = None,
    token: str | None = None,
    first_month: date = FIRST_MONTH,
    feed: str = peru.PAYROLL_PERU_FEED,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Backfill Chile or Peru payroll for every month from `first_month` through the month of the run date.

    The tables start empty unless they already exist in the output. A month is overwritten only if all its
    extracts are complete and at least one has payslips. Returns the outcome of each month; the job's note
    stores the totals and the error for each failed month.
    """
    months, (header_table, line_table) = (
        month_series(first_month, run_date),
        _PAYROLL_TABLES[feed],
    )
    with open_transaction(spark, source) as store:
        store.create(header_table)
        store.create(line_table)
        fetch_result = resolve_api(store, api, token).fetch_months(
            store, feed, months, run_date
        )
        monthly_stats = fetch_result.outcomes.groupBy("load_period", "batch_date").agg(
            F.min("error").alias("error"),
            total("requests").alias("requests"),
            total("records").alias("records"),
        )
        stats_by_month = {row.load_period: row for row in monthly_stats.collect()}
        outcomes = dict.fromkeys(months, EMPTY) | {
            month: _get_step_outcome(row.error, row.records)
            for month, row in stats_by_month.items()
        }
        loaded_months = {
            month: stats_by_month[month].batch_date
            for month in months
            if outcomes[month] == LOADED
        }
        pages = fetch_result.pages.filter(col("load_period").isin(list(loaded_months)))
        if loaded_months and feed == PAYROLL_CHILE_FEED:
            replace_months(
                store,
                materialize(unpack_pages(pages, schemas.PAYROLL_FEED)).rows,
                loaded_months,
                run_date,
            )
        elif loaded_months:
            peru.replace_peru_months(store, parse_page_bodies(pages), run_date)
        outcome_counts = {
            outcome: list(outcomes.values()).count(outcome)
            for outcome in (LOADED, EMPTY, FAILED)
        }
        errors = {
            str(month): row.error
            for month, row in sorted(stats_by_month.items())
            if row.error
        }
        store.report("backfill_from_source", **outcome_counts, errors=errors)

    headers_by_month = store.read_parts(header_table, map(str, loaded_months)).groupBy(
        "load_period"
    )
    lines_by_month = store.read_parts(line_table, map(str, loaded_months)).groupBy(
        "load_period"
    )
    return (
        create_small_df(spark, "load_period date, outcome string", outcomes.items())
        .join(monthly_stats, "load_period", "left")
        .join(
            headers_by_month.agg(
                count("*").alias("headers"), total("ingreso_bruto").alias("gross")
            ),
            "load_period",
            "left",
        )
        .join(lines_by_month.agg(count("*").alias("lines")), "load_period", "left")
        .fillna(0)
        .withColumn(
            "rejected_headers",
            when(col("outcome") == LOADED, expr("records - headers")).otherwise(0),
        )
        .select(
            "load_period",
            "outcome",
            "requests",
            "headers",
            "rejected_headers",
            "lines",
            "gross",
        )
    )
