"""Extract feeds from the paginated source into the raw tables that the nightly run reads.

A *batch* is one feed's data for one night and, for payroll, one month. It has one extract per source
account, and is complete only if all of those extracts are.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    coalesce,
    col,
    concat_ws,
    lit,
    shiftright,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, LongType, StructType

from crewledger.clock import DEFAULT_RUN_DATE, INCIDENT_WINDOW_DAYS
from crewledger.functions.parsing import as_number, as_whole
from crewledger.operators.keyed import lookup, union_all
from crewledger.operators.ordering import add_running_aggregates, running_sum
from crewledger.schemas import (
    API_PAGES,
    EMPLOYEE_FEED,
    INCIDENT_FEED,
    PAYROLL_FEED,
    SOURCE_PAGES,
)
from crewledger.session import run_in_parallel, materialize, create_small_df
from crewledger.sources.client import RetryPolicy, Transport
from crewledger.sources.feed_source import INCIDENT_FEEDS
from crewledger.sources.fetch import (
    Endpoints,
    FetchResult,
    LiveSource,
    ReplaySource,
    land_pages,
    read_landed_pages,
)
from crewledger.sources.landing import overwrite_batches
from crewledger.sources.pages import (
    EXTRACT_COLUMNS,
    parse_page_bodies,
    explode_raw_records,
    parse_raw_fields,
)
from crewledger.sources.warehouse import Source, Warehouse, open_transaction
from crewledger.table import Table

EMPLOYEES_FEED = "employees"
PAYROLL_CHILE_FEED = "payroll"

# Each raw table and the feeds that populate it, in order. Other feeds are read directly from their pages.
_RAW_TABLE_FEEDS = (
    (EMPLOYEE_FEED, [EMPLOYEES_FEED]),
    (INCIDENT_FEED, INCIDENT_FEEDS),
    (PAYROLL_FEED, [PAYROLL_CHILE_FEED]),
)
MAIN_FEEDS = [feed for _, feeds in _RAW_TABLE_FEEDS for feed in feeds]

_INGESTION_COLUMNS = (
    "seq",
    "batch_date",
    "feed",
    "load_period",
    "fetch_error",
    "raw_payload",
)
_PAGE_BUCKET_BITS = 12


class Batch(NamedTuple):
    """Identifies a batch by feed, night and, for payroll, month."""

    feed: str
    night: date
    month: date | None

    @property
    def name(self) -> str:
        """Return the batch name, e.g. `payroll/2024-03-01/2024-02-01`."""
        return "/".join(str(part) for part in self if part)


def _payroll_month() -> Column:
    return when(col("feed") == PAYROLL_CHILE_FEED, col("load_period"))


def _batch_name() -> Column:
    return concat_ws("/", "feed", "batch_date", _payroll_month())


def _cast_integer_fields(column: Column, data_type: DataType) -> Column:
    """Recursively cast the string leaves of `column` to integers where `data_type` declares them as bigint."""
    if isinstance(data_type, LongType):
        return as_whole(column)
    if "bigint" not in data_type.simpleString():
        return column
    if isinstance(data_type, ArrayType):
        return transform(
            column, lambda element: _cast_integer_fields(element, data_type.elementType)
        )
    return when(
        column.isNotNull(),
        struct(
            *(
                _cast_integer_fields(column[field.name], field.dataType).alias(
                    field.name
                )
                for field in data_type
            )
        ),
    )


def unpack_pages(pages: DataFrame, table: Table, first_seq: int = 1) -> DataFrame:
    """Explode accepted pages into raw table rows, with a gapless `seq` giving the order in which to apply them.

    Sequence numbers are derived from each page's `records` count, which avoids sorting pages or records.
    """
    page_keys = [*EXTRACT_COLUMNS, "page"]
    bucket_columns = [
        struct(
            "batch_date", _payroll_month(), array_position(lit(MAIN_FEEDS), col("feed"))
        ),
        struct("extract_id", "load_period", shiftright("page", _PAGE_BUCKET_BITS)),
    ]
    running_counts = add_running_aggregates(
        pages.select(*page_keys, "records"),
        [],
        ["page"],
        bucket_columns,
        before=running_sum(col("records")),
    )
    page_offsets = materialize(
        running_counts.drop("records").fillna(0, ["before"])
    ).broadcast_if_few()
    metadata_columns = [name for name in pages.columns if name in _INGESTION_COLUMNS]
    raw_records = explode_raw_records(
        parse_page_bodies(lookup(pages, page_offsets, page_keys, nulls_match=True)),
        *metadata_columns,
        "before",
    )

    payload_table = Table(
        table.name,
        [field for field in table.fields if field.name not in _INGESTION_COLUMNS],
    )
    records = parse_raw_fields(
        raw_records, payload_table.ddl.replace("bigint", "string")
    )
    typed_columns = {
        field.name: _cast_integer_fields(col(field.name), field.dataType)
        for field in StructType.fromDDL(payload_table.ddl)
    }
    seq = col("before") + col("pos") + first_seq
    return table.shape(
        records.withColumns({**typed_columns, "seq": seq, "raw_payload": col("raw")})
    )


def get_batch_statuses(store: Warehouse, feed: str) -> dict[str, dict]:
    """Return a feed's batch statuses by name: whether each was ever complete (`whole`) and its last fetch `error`."""
    return store.note(f"extracted/{feed}", {})


def _record_batch_statuses(
    store: Warehouse, errors: Mapping[Batch, str | None]
) -> None:
    for feed in {batch.feed for batch in errors}:
        feed_errors, new_statuses = {
            batch: error for batch, error in errors.items() if batch.feed == feed
        }, {}
        previous_statuses = get_batch_statuses(store, feed)
        for batch, error in feed_errors.items():
            new_statuses[batch.name] = {
                "whole": not error
                or previous_statuses.get(batch.name, {}).get("whole", False),
                "error": error,
            }
        store.set_note(f"extracted/{feed}", previous_statuses | new_statuses)
        latest_night = max(batch.night for batch in feed_errors)
        error = min(
            (
                error
                for batch, error in feed_errors.items()
                if error and batch.night == latest_night
            ),
            default=None,
        )
        last_response_id = store.note("last_response_id", 0)
        store.set_note(
            f"fetch/{feed}",
            {"run_date": str(latest_night), "error": error, "number": last_response_id},
        )


def _build_failure_markers(
    spark: SparkSession, failed_batches: Mapping[Batch, str]
) -> DataFrame:
    """Build a placeholder page for each failed batch, holding one null record and the `fetch_error`."""
    rows = [(*batch, error) for batch, error in failed_batches.items()]
    markers = create_small_df(
        spark,
        "feed string, batch_date date, load_period date, fetch_error string",
        rows,
    )
    return markers.withColumns(
        {"page": lit(1), "records": lit(1), "body": lit('{"data": [null]}')}
    )


def _populate_raw_table(
    store: Warehouse,
    table: Table,
    feeds: Sequence[str],
    errors: Mapping[Batch, str | None],
) -> None:
    """Overwrite the raw table with the complete batches of the nights just fetched, and land them as pending."""
    complete_batch_names = [
        name
        for feed in feeds
        for name, status in get_batch_statuses(store, feed).items()
        if status["whole"]
    ]
    table_errors = {
        batch: error for batch, error in errors.items() if batch.feed in feeds
    }
    failed_batches = {
        batch: error
        for batch, error in table_errors.items()
        if table is PAYROLL_FEED and batch.name not in complete_batch_names
    }
    nights = sorted(
        {
            batch.night
            for batch, error in table_errors.items()
            if not error or batch in failed_batches
        }
    )
    nights = nights[-1:] if table is EMPLOYEE_FEED else nights
    if not nights:
        return
    pages = read_landed_pages(store, feeds, *nights).filter(
        _batch_name().isin(complete_batch_names)
    )
    if failed_batches:
        pages = union_all([pages, _build_failure_markers(store.spark, failed_batches)])

    # Continue the sequence for a later night, because the streaming jobs identify records by `seq`.
    seq_state = store.note(
        f"numbered/{table.name}", {"night": "", "first_seq": 1, "rows": 0}
    )
    first_seq = seq_state["first_seq"] + (
        seq_state["rows"] if str(nights[0]) > seq_state["night"] else 0
    )
    raw_df, write_metrics = store.replace(table, unpack_pages(pages, table, first_seq))
    store.set_note(
        f"numbered/{table.name}",
        {"night": str(nights[-1]), "first_seq": first_seq, **write_metrics},
    )
    overwrite_batches(store, table, raw_df, nights)


def fetch_raw_tables(
    store: Warehouse, api: LiveSource | ReplaySource, run_date: date
) -> None:
    """Fetch every feed from `api`, record each batch's status, and write the complete batches to the raw tables."""
    fetch_result = api.fetch_all(store, run_date)
    batch_outcomes = fetch_result.outcomes.groupBy(
        "feed", "batch_date", _payroll_month()
    ).agg(F.min("error"))
    errors = {Batch(*batch): error for *batch, error in batch_outcomes.collect()}
    complete_batches = [batch for batch, error in errors.items() if not error]
    land_pages(
        store,
        FetchResult(
            *(
                df.filter(
                    _batch_name().isin([batch.name for batch in complete_batches])
                )
                for df in fetch_result
            )
        ),
    )
    _record_batch_statuses(store, errors)

    writes = [
        partial(_populate_raw_table, store, table, feeds, errors)
        for table, feeds in _RAW_TABLE_FEEDS
    ]
    if page_feeds := [
        batch.feed for batch in complete_batches if batch.feed not in MAIN_FEEDS
    ]:
        retained_pages = store.read_or_empty(API_PAGES).filter(
            ~col("feed").isin(page_feeds)
        )
        fetched_pages = API_PAGES.shape(read_landed_pages(store, page_feeds, run_date))
        writes.append(
            partial(store.replace, API_PAGES, retained_pages.unionByName(fetched_pages))
        )
    run_in_parallel(store.spark, *writes)
    for table in (API_PAGES, *(table for table, _ in _RAW_TABLE_FEEDS)):
        if not store.has(table):
            store.create(table)


def load_recorded_feeds(
    store: Warehouse, feeds: Sequence[str] = MAIN_FEEDS
) -> ReplaySource:
    """Return a source that replays `source_pages` for `feeds`. Their raw tables start empty, regardless of the input."""
    for table, table_feeds in _RAW_TABLE_FEEDS:
        if not set(feeds).isdisjoint(table_feeds):
            store.create(table)
    has_batch = (col("feed") != PAYROLL_CHILE_FEED) | col("load_period").isNotNull()
    return ReplaySource(
        store.read(SOURCE_PAGES).filter(col("feed").isin(*feeds) & has_batch)
    )


def _summarize_raw_tables(store: Warehouse) -> DataFrame:
    def summarize_table(
        table: Table,
        id_col: str,
        owner_col: str,
        amount_col: str,
        array_col: str | None,
        **extra_columns: Column,
    ) -> DataFrame:
        null_columns = {"load_period": lit(None).cast("date"), "fetch_error": lit(None)}
        df = store.read(table).withColumns(
            extra_columns if table is PAYROLL_FEED else null_columns | extra_columns
        )
        return df.select(
            lit(table.name).alias("table_name"),
            *("seq", "feed", "batch_date", "load_period"),
            col("fetch_error").isNotNull().alias("failed"),
            col(id_col).alias("record_id"),
            col(owner_col).alias("owner_id"),
            as_number(amount_col).alias("amount"),
            (coalesce(array_size(array_col), lit(0)) if array_col else lit(0)).alias(
                "nested_elements"
            ),
        )

    snapshot_date = store.note(f"numbered/{EMPLOYEE_FEED.name}", {}).get("night")
    employee_columns = {
        "feed": lit(EMPLOYEES_FEED),
        "batch_date": lit(snapshot_date).cast("date"),
    }
    payroll_columns = {"feed": lit(PAYROLL_CHILE_FEED)}
    return union_all(
        [
            summarize_table(
                EMPLOYEE_FEED,
                "id",
                "person_id",
                "current_job.base_wage",
                "jobs",
                **employee_columns,
            ),
            summarize_table(INCIDENT_FEED, "id", "employee_id", "days_count", None),
            summarize_table(
                PAYROLL_FEED,
                "liquidacion_id",
                "employee_id",
                "income_gross",
                "lines_settlement",
                **payroll_columns,
            ),
        ]
    )


def extract_feeds(
    spark: SparkSession,
    source: Source,
    endpoints: Endpoints | None = None,
    token: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    payroll_months: Sequence[date] | None = None,
    incident_days: int | None = INCIDENT_WINDOW_DAYS,
    policy: RetryPolicy = RetryPolicy(pause=0.5),
    transport: Transport | None = None,
) -> DataFrame:
    """Populate the nightly run's raw tables from `endpoints`, or by replaying `source_pages` if none are given.

    Complete batches replace their feed's raw data (for employees, only the latest snapshot) and are landed
    as pending until they are loaded. Feeds that are not fetched, or whose fetch fails, keep their existing
    data, but a failed payroll month gets a row with the `fetch_error`. Every failure is recorded with its
    cause (see `get_batch_statuses`) and fails that feed's nightly step until the feed is fetched again.
    For a live source, `payroll_months` defaults to the month before the run date.

    Returns one row per raw record with its batch, record id, owner id, main amount (wage, days or
    gross pay) and number of jobs or lines.
    """
    with open_transaction(spark, source) as store:
        if endpoints is None:
            api = load_recorded_feeds(store)
        else:
            api = LiveSource(
                endpoints, token, policy, transport, payroll_months, incident_days
            )
        fetch_raw_tables(store, api, run_date)
        return _summarize_raw_tables(store)
