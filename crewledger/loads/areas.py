"""Load organisation units (areas)."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from crewledger.clock import DEFAULT_RUN_DATE
from crewledger.loads.keyed_load import get_source_columns, load_records
from crewledger.schemas import AREAS
from crewledger.session import MaterializedResult
from crewledger.sources.pages import (
    PAGE_ORDER,
    read_feed_pages,
    parse_records,
    build_string_schema,
)
from crewledger.sources.warehouse import Source, Warehouse, open_transaction
from crewledger.table import Table


def load_areas(
    store: Warehouse, pages: DataFrame, run_date: date, table: Table = AREAS
) -> MaterializedResult:
    """Parse the records in `pages` and upsert them into one country's areas table."""
    columns = get_source_columns(table)
    records = parse_records(pages, build_string_schema(columns)).select(
        *PAGE_ORDER, *columns
    )
    result = load_records(store, table, records, PAGE_ORDER, run_date)
    store.report(f"sync_{table.name}", **result.measures)
    return result


def sync_areas(
    spark: SparkSession, source: Source, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Upsert the saved area pages into `areas`; return the table with each row's `action`."""
    with open_transaction(spark, source) as store:
        return load_areas(store, read_feed_pages(store, AREAS.name), run_date).rows
