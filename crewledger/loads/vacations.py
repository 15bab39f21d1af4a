"""Load vacation requests, including those with no matching employee."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, datediff, lit

from crewledger.clock import DEFAULT_RUN_DATE, VACATION_WINDOW_DAYS
from crewledger.functions.parsing import as_date, as_number
from crewledger.functions.text import null_if_in, trimmed
from crewledger.loads.keyed_load import get_source_columns, load_records
from crewledger.schemas import VACATIONS
from crewledger.session import MaterializedResult
from crewledger.sources.pages import (
    PAGE_ORDER,
    read_feed_pages,
    parse_records,
    build_string_schema,
)
from crewledger.sources.warehouse import Source, Warehouse, open_transaction

FEED = "vacations"
RECORD_SCHEMA = build_string_schema(get_source_columns(VACATIONS))

# Sentinel values that the source uses for a missing date.
_UNSET_DATES = ("", "0000-00-00")


def clean_vacations(records: DataFrame) -> DataFrame:
    """Null out unset dates and round `working_days`. Other invalid values are left for validation to reject."""
    rounded_days = F.round(as_number("working_days")).try_cast("bigint").cast("string")
    return records.withColumns(
        {
            "working_days": coalesce(rounded_days, "working_days"),
            "start_date": null_if_in(trimmed("start_date"), *_UNSET_DATES),
            "end_date": null_if_in(trimmed("end_date"), *_UNSET_DATES),
        }
    )


def _ended_before_window(window_days: int) -> Column:
    return coalesce(
        datediff("batch_date", as_date("end_date")) >= window_days, lit(False)
    )


def filter_recent_vacations(
    records: DataFrame, window_days: int = VACATION_WINDOW_DAYS
) -> DataFrame:
    """Return cleaned records, excluding those that ended at least `window_days` before their batch date."""
    recent = records.filter(~_ended_before_window(window_days))
    return clean_vacations(recent).select(*PAGE_ORDER, *get_source_columns(VACATIONS))


def load_vacations(
    store: Warehouse,
    pages: DataFrame,
    run_date: date,
    window_days: int = VACATION_WINDOW_DAYS,
) -> MaterializedResult:
    """Parse the feed pages and upsert recent requests into `vacations`."""
    records = filter_recent_vacations(parse_records(pages, RECORD_SCHEMA), window_days)
    merged = load_records(store, VACATIONS, records, PAGE_ORDER, run_date)
    store.report("sync_vacations", **merged.measures)
    return merged


def sync_vacations(
    spark: SparkSession,
    source: Source,
    run_date: date = DEFAULT_RUN_DATE,
    window_days: int = VACATION_WINDOW_DAYS,
) -> DataFrame:
    """Upsert recent requests from the saved pages into `vacations` and return the table with each row's `action`."""
    with open_transaction(spark, source) as store:
        return load_vacations(
            store, read_feed_pages(store, FEED), run_date, window_days
        ).rows
