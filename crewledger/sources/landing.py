"""Land each fetched batch as JSON files, so that a failed load can resume without fetching again.

A batch is landed once and stays pending until it loads successfully. Its files are then retained
as an audit trail of the raw source data.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from itertools import batched
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    count,
    count_distinct,
    count_if,
    lit,
)

from crewledger.clock import DEFAULT_RUN_DATE
from crewledger.functions.totals import total
from crewledger.operators.keyed import union_all
from crewledger.schemas import EMPLOYEE_FEED, INCIDENT_FEED, PAYROLL_FEED
from crewledger.session import run_in_parallel, materialize
from crewledger.sources.warehouse import Source, Warehouse, open_warehouse
from crewledger.table import Field, Table

log = logging.getLogger(__name__)

LOADED, FAILED = "loaded", "failed"


class _FeedSpec(NamedTuple):
    table: Table
    id_column: str
    nested_column: str | None = None
    has_copies: bool = False


_FEED_SPECS = (
    _FeedSpec(EMPLOYEE_FEED, "id", "jobs"),
    _FeedSpec(INCIDENT_FEED, "id", has_copies=True),
    _FeedSpec(PAYROLL_FEED, "liquidacion_id", "lines_settlement"),
)


def get_landing_table(feed: Table) -> Table:
    """Return a feed's landing table: JSON files partitioned by `batch_date`."""
    extra_fields = [] if "batch_date" in feed.columns else [Field("batch_date", "date")]
    return Table(
        f"landed_{feed.name}",
        [*feed.fields, *extra_fields],
        filed_by="batch_date",
        format="json",
    )


def _ensure_batch_date(df: DataFrame, run_date: date) -> DataFrame:
    return (
        df if "batch_date" in df.columns else df.withColumn("batch_date", lit(run_date))
    )


def land_new_batches(
    store: Warehouse, feed: Table, df: DataFrame, run_date: date
) -> None:
    """Land the batches that are not landed yet. If `df` has no `batch_date` column, `run_date` is used."""
    landed_dates = [
        date.fromisoformat(partition)
        for partition in store.parts(get_landing_table(feed))
    ]
    store.replace_parts(
        get_landing_table(feed),
        _ensure_batch_date(df, run_date).filter(~col("batch_date").isin(landed_dates)),
    )


def overwrite_batches(
    store: Warehouse, feed: Table, df: DataFrame, batch_dates: Sequence[date]
) -> None:
    """Overwrite the batches for `batch_dates` with `df` and mark them pending, even if they were already loaded."""
    store.replace_parts(
        get_landing_table(feed),
        _ensure_batch_date(df, batch_dates[-1]),
        map(str, batch_dates),
    )
    for batch_date in batch_dates:
        _set_batch_status(store, feed, str(batch_date), {})


def get_batch_statuses(store: Warehouse, feed: Table) -> dict[str, dict]:
    """Return each landed batch's last load status by date, oldest first: its `outcome`, and `error` or metrics."""
    statuses = store.note(f"batches/{feed.name}", {})
    return {
        batch: statuses.get(batch, {})
        for batch in sorted(store.parts(get_landing_table(feed)))
    }


def _set_batch_status(store: Warehouse, feed: Table, batch: str, status: dict) -> None:
    store.set_note(
        f"batches/{feed.name}", get_batch_statuses(store, feed) | {batch: status}
    )


def list_pending_batches(store: Warehouse, feed: Table) -> list[str]:
    """List the dates of landed batches that have not loaded successfully, oldest first."""
    return [
        batch
        for batch, status in get_batch_statuses(store, feed).items()
        if status.get("outcome") != LOADED
    ]


def load_pending_batches(
    store: Warehouse, feed: Table, load: Callable[[Warehouse, DataFrame], dict]
) -> list[str]:
    """Pass each pending batch to `load`, oldest first, and return their dates.

    A batch is marked as loaded, with the metrics that `load` returns, in the same transaction as the
    load's writes. An error is recorded and stops the run, since batches must load in order.
    """
    pending = list_pending_batches(store, feed)
    for batch in pending:
        try:
            with store.update() as txn:
                df, counts = materialize(
                    txn.read_parts(get_landing_table(feed), [batch])
                )
                _set_batch_status(
                    txn,
                    feed,
                    batch,
                    {"outcome": LOADED, "records": counts["rows"], **load(txn, df)},
                )
        except Exception as error:
            _set_batch_status(
                store,
                feed,
                batch,
                {"outcome": FAILED, "error": f"{type(error).__name__}: {error}"},
            )
            raise
    return pending


def load_backlog(
    store: Warehouse,
    feed: Table,
    load: Callable[[Warehouse, DataFrame, list[date]], dict[str, dict]],
    group_size: int,
) -> list[str]:
    """Pass pending batches to `load` in groups of up to `group_size`, oldest first, and return the loaded dates.

    `load` returns each batch's metrics by date. A group of one is left to `load_pending_batches`. So is everything
    from a failed group onward: that group commits nothing, and the batches before the bad one can still load singly.
    """
    loaded = []
    for batches in batched(list_pending_batches(store, feed), group_size):
        if len(batches) == 1:
            break
        batch_dates = [date.fromisoformat(batch) for batch in batches]
        batch_sizes = array(
            *(count_if(col("batch_date") == batch_date) for batch_date in batch_dates)
        )
        try:
            with store.update() as txn:
                df, counts = materialize(
                    txn.read_parts(get_landing_table(feed), batches), sizes=batch_sizes
                )
                metrics = load(txn, df, batch_dates)
                for batch, size in zip(batches, counts["sizes"], strict=True):
                    _set_batch_status(
                        txn,
                        feed,
                        batch,
                        {"outcome": LOADED, "records": size, **metrics[batch]},
                    )
        except Exception:
            # The caller's transaction may hold partial writes from this group, so all of it must be rolled back.
            if store.is_draft:
                raise
            log.exception(
                "Batches %s to %s of %s did not load together.",
                batches[0],
                batches[-1],
                feed.name,
            )
            break
        loaded += batches
    return loaded


def land_feeds(store: Warehouse, run_date: date) -> None:
    """Land new batches from whichever of the employee, incident and payroll feed tables exist."""

    def land_feed(spec: _FeedSpec) -> None:
        df = txn.read_or_empty(spec.table)
        land_new_batches(
            txn, spec.table, df.distinct() if spec.has_copies else df, run_date
        )

    with store.update() as txn:
        run_in_parallel(
            store.spark, *(partial(land_feed, spec) for spec in _FEED_SPECS)
        )


def land_raw_batches(
    spark: SparkSession, source: Source, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Land the employee, incident and payroll feeds, and summarize each batch from its landed files."""

    def read_summary_columns(spec: _FeedSpec) -> DataFrame:
        return store.read(get_landing_table(spec.table)).select(
            lit(spec.table.name).alias("entity"),
            "batch_date",
            "seq",
            col(spec.id_column).alias("id"),
            (array_size(spec.nested_column) if spec.nested_column else lit(0)).alias(
                "nested"
            ),
        )

    store = open_warehouse(spark, source)
    land_feeds(store, run_date)
    return (
        union_all(map(read_summary_columns, _FEED_SPECS))
        .groupBy("entity", "batch_date")
        .agg(
            count("*").alias("records"),
            count_distinct("id").alias("distinct_ids"),
            total("nested").alias("nested_elements"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
        )
    )
