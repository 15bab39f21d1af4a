"""Streaming jobs that process whole extracts, which may span several micro-batches.

Incoming rows are buffered in a table. Any later micro-batch can change the contents of an extract, so
the affected results are recomputed from the buffer rather than updated incrementally.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, count_distinct, lit, struct

from crewledger.clock import DEFAULT_RUN_DATE, run_timestamp
from crewledger.functions.parsing import as_flag, as_number
from crewledger.functions.totals import total
from crewledger.loads import payroll, vacations
from crewledger.loads.changes import detect_changes, join_existing_rows, apply_changes
from crewledger.loads.keyed_load import get_source_columns, upsert_with_audit_columns
from crewledger.operators.keyed import KEPT
from crewledger.operators.validation import cast_and_validate, filter_valid_records
from crewledger.schemas import (
    API_PAGES,
    PAYROLL_FEED,
    PAYSLIP_HEADER_FIELDS,
    PAYSLIP_LINE_FIELDS,
    VACATIONS,
)
from crewledger.session import run_in_parallel, materialize
from crewledger.sources.dead_letters import file_dead_letters
from crewledger.sources.pages import (
    PAGE_ORDER,
    PAGE_ORDER_FIELDS,
    get_complete_pages,
    parse_records,
    register_extracts,
)
from crewledger.sources.warehouse import Source, Warehouse, open_warehouse
from crewledger.streaming.runner import (
    FileStreamSource,
    process_available_batches,
    read_file_stream,
)
from crewledger.table import DEFAULT_ROWS_PER_RANGE, Field, Table, fields

BUFFERED_PAYROLL = replace(PAYROLL_FEED, name="held_payroll")
BUFFERED_VACATION_PAGES = replace(API_PAGES, name="held_vacation_pages")

# For each id written by the stream: the row it wrote and the row it overwrote, if any, for rollback.
STREAMED_VACATIONS = Table(
    "streamed_vacations",
    [Field("id", "bigint"), *fields(VACATIONS.row_type, "written", "displaced")],
    key=["id"],
    range_rows=DEFAULT_ROWS_PER_RANGE,
)

FETCHED_VACATIONS = Table(
    "fetched_vacations",
    [
        *PAGE_ORDER_FIELDS,
        *map(VACATIONS.field, get_source_columns(VACATIONS)),
        *fields("string", "error", "payload"),
    ],
    filed_by="batch_date",
)

_PAYSLIP_ID_FIELDS = [
    *fields("bigint", "seq", "liquidacion_id", "employee_id"),
    Field("rut"),
]

FETCHED_PAYSLIPS = Table(
    "fetched_payslips",
    [*_PAYSLIP_ID_FIELDS, Field("batch_date", "date"), *PAYSLIP_HEADER_FIELDS],
    filed_by="load_period",
)
FETCHED_PAYSLIP_LINES = Table(
    "fetched_payslip_lines",
    [*_PAYSLIP_ID_FIELDS, Field("pos", "int"), *PAYSLIP_LINE_FIELDS],
    filed_by="load_period",
)


def stream_payroll_months(
    spark: SparkSession,
    source: Source,
    inbox: FileStreamSource | str,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Load payslip headers and lines, without validation, from each month's latest non-failed extract.

    A late-arriving failure marker reverts the month to the previous extract. Returns a monthly
    summary of the output tables.
    """

    def overwrite_affected_months(txn: Warehouse, batch_df: DataFrame) -> None:
        affected_months = txn.append(
            BUFFERED_PAYROLL, batch_df, months=collect_set("load_period")
        ).measures["months"]
        buffered_df = txn.read(BUFFERED_PAYROLL).filter(
            col("load_period").isin(affected_months)
        )
        payslips = payroll.filter_by_extracts(
            buffered_df, payroll.get_latest_successful_extracts(buffered_df)
        )
        passthrough_cols = [*payroll.PAYSLIP_ID_COLUMNS, "batch_date"]
        headers = payroll.build_payslip_headers(
            payslips, passthrough_cols, payroll.feed_record_json(), as_number
        )
        headers = headers.withColumns(
            {"cerrada": as_flag("cerrada"), "created_at": run_timestamp(run_date)}
        )
        lines = payroll.explode_payslip_lines(payslips, passthrough_cols).withColumn(
            "create_at", run_timestamp(run_date)
        )

        def write(table: Table, df: DataFrame) -> None:
            txn.replace_parts(table, table.shape(df), map(str, affected_months))

        run_in_parallel(
            spark,
            lambda: write(FETCHED_PAYSLIPS, headers),
            lambda: write(FETCHED_PAYSLIP_LINES, lines),
        )

    warehouse = open_warehouse(spark, source)
    process_available_batches(
        warehouse,
        "payroll_months",
        read_file_stream(spark, inbox, PAYROLL_FEED),
        overwrite_affected_months,
    )
    monthly_totals = (
        warehouse.read_or_empty(FETCHED_PAYSLIPS)
        .groupBy("load_period", "batch_date")
        .agg(
            count("*").alias("payslips"),
            count_distinct("employee_id").alias("people"),
            total("ingreso_bruto").alias("gross"),
        )
    )
    line_counts = (
        warehouse.read_or_empty(FETCHED_PAYSLIP_LINES)
        .groupBy("load_period")
        .agg(count("*").alias("lines"))
    )
    summary = monthly_totals.join(line_counts, "load_period", "left").fillna(
        0, ["lines"]
    )
    return summary.select(
        "load_period", "batch_date", "payslips", "people", "lines", "gross"
    )


def _reprocess_vacation_batches(
    warehouse: Warehouse, batch_dates: list[date], run_date: date
) -> DataFrame:
    """Rebuild the records of the complete extracts for `batch_dates` and return the ids whose records changed."""
    partitions = [str(batch_date) for batch_date in batch_dates]
    previous_df = warehouse.read_parts(FETCHED_VACATIONS, partitions)
    buffered_df = warehouse.read(BUFFERED_VACATION_PAGES).filter(
        col("batch_date").isin(batch_dates)
    )
    pages = get_complete_pages(register_extracts(warehouse, buffered_df))
    records = cast_and_validate(
        vacations.filter_recent_vacations(
            parse_records(pages, vacations.RECORD_SCHEMA)
        ),
        VACATIONS,
    )
    current_df, metrics = warehouse.replace_parts(
        FETCHED_VACATIONS, records, partitions, rejected=count("error")
    )
    if metrics["rejected"]:
        file_dead_letters(warehouse, current_df, VACATIONS, run_date)
    signed_df = filter_valid_records(
        previous_df.withColumn("sign", lit(-1)).unionByName(
            current_df.withColumn("sign", lit(1))
        )
    )
    changes = signed_df.groupBy(*signed_df.drop("sign").columns).agg(
        F.sum("sign").alias("net")
    )
    return changes.filter("net != 0").select("id").distinct()


def _read_candidate_records(
    warehouse: Warehouse, affected_ids: DataFrame, since: date
) -> DataFrame:
    """Read valid records, including each affected id's latest. Scan before `since` only if an id has no recent record."""

    def read_partitions(partitions: Iterable[str]) -> DataFrame:
        return filter_valid_records(
            warehouse.read_parts(FETCHED_VACATIONS, partitions)
        ).join(affected_ids, "id", "left_semi")

    partitions = warehouse.parts(FETCHED_VACATIONS)
    recent_df = read_partitions(
        partition for partition in partitions if partition >= str(since)
    )
    return (
        recent_df
        if affected_ids.join(recent_df, "id", "left_anti").isEmpty()
        else read_partitions(partitions)
    )


def _merge_affected_ids(
    warehouse: Warehouse, affected_ids: DataFrame, since: date, run_date: date
) -> None:
    """Upsert each affected id's latest valid record or, if none remains, roll back the stream's write."""

    def sync_rows(table: Table, df: DataFrame) -> None:
        updates_df = affected_ids.join(
            df.select("id", struct(*table.columns).alias("row")), "id", "left"
        )
        apply_changes(
            warehouse, table, detect_changes(warehouse, table, updates_df, col("row"))
        )

    current_df = join_existing_rows(
        warehouse, VACATIONS, affected_ids
    ).withColumnRenamed("before", "present")
    # If the current row differs from the one the stream wrote, another job wrote it, so it becomes the baseline.
    baseline_expr = (
        "if(present = before.written, before.displaced, present) as displaced"
    )
    baseline_df = materialize(
        join_existing_rows(warehouse, STREAMED_VACATIONS, current_df).selectExpr(
            "id", baseline_expr
        )
    ).rows
    records = _read_candidate_records(warehouse, affected_ids, since)
    merged_df = upsert_with_audit_columns(
        baseline_df.dropna().select("displaced.*"),
        VACATIONS,
        records,
        PAGE_ORDER,
        run_date,
    )
    merged_df = materialize(merged_df).rows
    written_df = merged_df.filter(col("action") != KEPT).select(
        "id", struct(*VACATIONS.columns).alias("written")
    )
    run_in_parallel(
        warehouse.spark,
        lambda: sync_rows(VACATIONS, merged_df),
        lambda: sync_rows(STREAMED_VACATIONS, written_df.join(baseline_df, "id")),
    )


def stream_vacation_sync(
    spark: SparkSession,
    source: Source,
    inbox: FileStreamSource | str,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Buffer vacation pages until their extract is complete, then merge it and return the table.

    A refetched page replaces its earlier response even after the merge, which may retract a
    record. Only ids whose records changed are merged, so other jobs may write to the table
    between micro-batches.
    """

    def merge_complete_extracts(txn: Warehouse, batch_df: DataFrame) -> None:
        batch_dates = txn.append(
            BUFFERED_VACATION_PAGES, batch_df, days=collect_set("batch_date")
        ).measures["days"]
        if not batch_dates:
            return
        affected_ids, metrics = materialize(
            _reprocess_vacation_batches(txn, batch_dates, run_date)
        )
        if metrics["rows"]:
            _merge_affected_ids(txn, affected_ids, min(batch_dates), run_date)
        txn.report("stream_vacation_sync", merged_ids=metrics["rows"])

    warehouse = open_warehouse(spark, source)
    responses = read_file_stream(spark, inbox, API_PAGES).filter(
        col("feed") == vacations.FEED
    )
    process_available_batches(
        warehouse, "vacation_sync", responses, merge_complete_extracts
    )
    return warehouse.read_or_empty(VACATIONS).select(get_source_columns(VACATIONS))
