"""Load recruitment processes. This load is scheduled separately from the nightly run."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from crewledger.clock import DEFAULT_RUN_DATE
from crewledger.loads.keyed_load import load_records
from crewledger.session import MaterializedResult
from crewledger.sources.pages import PAGE_ORDER, read_feed_pages, parse_records
from crewledger.sources.warehouse import Source, Warehouse, open_transaction
from crewledger.table import Field, Table, fields

FEED = "recruitment"

SELECTION_PROCESSES = Table(
    "selection_processes",
    [
        Field("id_proceso", "bigint", required=True),
        Field("name_role", limit=255),
        *fields("bigint", "area_id", "company_id"),
        Field("workday", limit=255),
        Field("hours_by_week", "decimal(5,2)"),
        Field("article_22", "boolean"),
        Field("status", limit=255),
        *fields("date", "start_date", "end_date"),
        Field("created_at", "timestamp"),
        *fields("bigint", "supervisor_id", "recruiter_id"),
        Field("fecha_actualizacion", "timestamp_ntz"),
    ],
    key=["id_proceso"],
)

_RECORD_SCHEMA = """
    id string, name string, workday string, hours_by_week string, article_22 string, status string,
    start_date string, end_date string, created_at string,
    area struct<id: string>, company struct<id: string>,
    supervisor struct<id: string>, recruiter struct<id: string>"""


def _flatten_processes(pages: DataFrame) -> DataFrame:
    return parse_records(pages, _RECORD_SCHEMA).selectExpr(
        *PAGE_ORDER,
        "id as id_proceso",
        "name as name_role",
        *(
            "workday",
            "hours_by_week",
            "article_22",
            "status",
            "start_date",
            "end_date",
            "created_at",
        ),
        *(
            f"{entity}.id as {entity}_id"
            for entity in ("area", "company", "supervisor", "recruiter")
        ),
    )


def read_processes(store: Warehouse) -> DataFrame:
    """Read all saved versions of each process, flattened to the table's column names with values still as strings."""
    return _flatten_processes(read_feed_pages(store, FEED))


def load_recruitment(
    store: Warehouse, pages: DataFrame, run_date: date
) -> MaterializedResult:
    """Upsert the records from parsed pages into `selection_processes`."""
    merge_result = load_records(
        store, SELECTION_PROCESSES, _flatten_processes(pages), PAGE_ORDER, run_date
    )
    store.report("sync_recruitment", **merge_result.measures)
    return merge_result


def sync_recruitment(
    spark: SparkSession, source: Source, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Upsert the saved recruitment pages into `selection_processes`; return the processes."""
    with open_transaction(spark, source) as store:
        return load_recruitment(
            store, read_feed_pages(store, FEED), run_date
        ).rows.drop("fecha_actualizacion", "action")
