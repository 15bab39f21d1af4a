"""Payslips, stored as headers and lines and overwritten by monthly partition.

An *extract* is one fetch of a month: the feed rows that share `load_period` and `batch_date`. A row
with a `fetch_error` is not a payslip; it marks its extract as failed. Rows are always partitioned by
the requested period, regardless of the period on the payslip, so that reloads create no duplicates.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    date_format,
    expr,
    lit,
    posexplode,
    struct,
    to_json,
    when,
    year,
)

from crewledger.clock import (
    DEFAULT_RUN_DATE,
    month_series,
    previous_month,
    run_timestamp,
)
from crewledger.functions.parsing import as_measure, parse_month
from crewledger.functions.totals import total
from crewledger.loads.payroll_parts import (
    DeletionResult,
    InputPartitions,
    clear_months,
    save_partition_stats,
    summary,
)
from crewledger.operators import ordering
from crewledger.operators.keyed import lookup, union_all
from crewledger.operators.ordering import (
    build_id_buckets,
    add_running_aggregates,
    running_sum,
)
from crewledger.operators.validation import cast_and_validate, is_valid
from crewledger.schemas import (
    PAYROLL_FEED,
    PAYSLIP_LINE_FIELDS,
    PAYSLIP_MEASURES,
    SETTLEMENT_ITEMS,
    SETTLEMENTS,
)
from crewledger.session import (
    MaterializedResult,
    run_in_parallel,
    materialize,
    create_small_df,
)
from crewledger.sources.dead_letters import file_dead_letters
from crewledger.sources.warehouse import Source, Warehouse, read_table, open_transaction
from crewledger.table import Table

FIRST_MONTH = date(2019, 1, 1)

ExtractDatesByMonth = dict[date, date | None]

PAYSLIP_ID_COLUMNS = ("seq", "load_period", "liquidacion_id", "employee_id", "rut")
_INGESTION_COLUMNS = ("seq", "batch_date", "load_period", "fetch_error", "raw_payload")


def build_payslip_headers(
    payslips: DataFrame,
    passthrough_columns: Sequence[str],
    raw_json: Column,
    parse_measure: Callable[[str], Column] = as_measure,
) -> DataFrame:
    """Build one header row per raw payslip, including its `raw_json`. `cerrada` stays a string until validation."""
    parsed_df = payslips.withColumn("pay_period", parse_month("year", "month"))
    return parsed_df.select(
        *passthrough_columns,
        date_format("pay_period", "MM-yyyy").alias("periodo"),
        year("pay_period").alias("anio"),
        F.month("pay_period").alias("mes"),
        "pay_period",
        *(parse_measure(field).alias(name) for name, field in PAYSLIP_MEASURES.items()),
        col("closed").alias("cerrada"),
        raw_json.alias("raw_payload"),
    )


def explode_payslip_lines(
    payslips: DataFrame, passthrough_columns: Sequence[str]
) -> DataFrame:
    """Explode raw payslips into one typed row per line, with its zero-based position `pos`."""
    lines = payslips.select(
        *passthrough_columns, posexplode("lines_settlement").alias("pos", "line")
    )
    flattened_df = lines.select(
        *passthrough_columns, "pos", "line.*"
    ).withColumnRenamed("type", "item_type")
    measure_columns = [
        field.name for field in PAYSLIP_LINE_FIELDS if field.type == "double"
    ]
    return flattened_df.withColumns(
        {name: as_measure(name) for name in measure_columns}
    )


def feed_record_json() -> Column:
    """Return a payroll feed row's source JSON, rebuilt from its columns if `raw_payload` is null."""
    record = struct(
        *(name for name in PAYROLL_FEED.columns if name not in _INGESTION_COLUMNS)
    )
    return coalesce("raw_payload", to_json(record, {"ignoreNullFields": "false"}))


def get_latest_successful_extracts(feed: DataFrame) -> ExtractDatesByMonth:
    """Map each month in the feed to the `batch_date` of its latest successful extract, or None if all failed.

    There is one entry per month, so the result is safe to collect regardless of feed size.
    """
    extracts = feed.groupBy("load_period", "batch_date").agg(
        count("fetch_error").alias("errors")
    )
    latest_df = extracts.groupBy("load_period").agg(
        F.max(when(col("errors") == 0, col("batch_date")))
    )
    return dict(latest_df.collect())


def filter_by_extracts(feed: DataFrame, extracts: ExtractDatesByMonth) -> DataFrame:
    """Filter the feed to the rows of the given extracts."""
    successful_extracts = {month: batch for month, batch in extracts.items() if batch}
    extract_keys = [f"{month}/{batch}" for month, batch in successful_extracts.items()]
    # The first two predicates are pushed down to the file scan; the third matches each month to its own batch.
    return feed.filter(
        col("load_period").isin(list(successful_extracts))
        & col("batch_date").isin(list(set(successful_extracts.values())))
        & concat_ws("/", "load_period", "batch_date").isin(extract_keys)
    )


def _add_record_offsets(payslips: DataFrame) -> DataFrame:
    """Add each payslip's `record_no` within its month, and its global offsets `headers_before` and `lines_before`.

    Only the per-payslip line counts are sorted, never the lines themselves.
    """
    line_count = coalesce(array_size("lines_settlement.type"), lit(0)).alias("lines")
    counts_df, metrics = materialize(
        payslips.select("seq", "load_period", lit(1).alias("headers"), line_count)
    )
    count_columns = ("headers", "lines")
    running_sums = {name: running_sum(col(name)) for name in count_columns}
    buckets = (
        build_id_buckets("seq") if metrics["rows"] > 1 << ordering.BLOCK_BITS else []
    )
    within_month_df = add_running_aggregates(
        counts_df, ["load_period"], ["seq"], buckets, **running_sums
    )
    monthly_totals_df = counts_df.groupBy("load_period").agg(
        *(F.sum(name).alias(name) for name in count_columns)
    )
    month_offsets_df = add_running_aggregates(
        monthly_totals_df, [], ["load_period"], [], **running_sums
    ).toDF("load_period", "other_headers", "other_lines")
    offset_exprs = [f"{name} + other_{name} as {name}_before" for name in count_columns]
    offsets_df = (
        within_month_df.join(month_offsets_df, "load_period")
        .fillna(0)
        .selectExpr("seq", "headers + 1 as record_no", *offset_exprs)
    )
    return payslips.join(materialize(offsets_df).broadcast_if_few(), "seq")


def replace_months(
    store: Warehouse,
    feed: DataFrame,
    extracts: ExtractDatesByMonth,
    run_date: date,
    input_parts: InputPartitions | None = None,
) -> DataFrame:
    """Overwrite each month that has a successful extract, in both tables, leaving other months unchanged.

    Lines are loaded even if their header is rejected. Returns the `table` and `load_period` of every
    rejected row; the rows themselves are dead-lettered. Reloads with no other write to the payroll
    tables between them may share `input_parts`, so that only the first scans the whole input.
    """

    def write_partitions(table: Table, valid_df: DataFrame) -> int:
        written_df, counts = store.replace_parts(
            table, valid_df.selectExpr(*table.columns), map(str, successful_extracts)
        )
        monthly_stats_df = written_df.groupBy("load_period").agg(
            summary(table, lit(True))
        )
        save_partition_stats(
            store,
            table,
            {str(month): stats.asDict() for month, stats in monthly_stats_df.collect()},
        )
        return counts["rows"]

    def write_dead_letters(table: Table, validated_df: DataFrame) -> MaterializedResult:
        rejected = materialize(validated_df.filter(~is_valid()))
        if rejected.measures["rows"]:
            file_dead_letters(store, rejected.rows, table, run_date, "liquidacion_id")
        return rejected

    def load_table(
        table: Table,
        df: DataFrame,
        offset_expr: str,
        audit_column: str,
        deletion: DeletionResult,
    ) -> DataFrame:
        validated_df = cast_and_validate(df, table)
        output_df = validated_df.withColumns(
            {
                "id": expr(offset_expr) + (deletion.last_id + 1),
                audit_column: run_timestamp(run_date),
            }
        )
        inserted_count, (rejected_df, counts) = run_in_parallel(
            store.spark,
            partial(write_partitions, table, output_df.filter(is_valid())),
            partial(write_dead_letters, table, validated_df),
        )
        store.report(
            f"load_{table.name}",
            deleted=deletion.removed,
            inserted=inserted_count,
            rejected=counts["rows"],
        )
        return rejected_df.select(lit(table.name).alias("table"), "load_period")

    def flatten_payslips() -> tuple[DataFrame, DataFrame]:
        payslips = _add_record_offsets(filter_by_extracts(feed, successful_extracts))
        headers = build_payslip_headers(
            payslips,
            [*PAYSLIP_ID_COLUMNS, "record_no", "headers_before"],
            feed_record_json(),
        )
        return headers, explode_payslip_lines(
            payslips, [*PAYSLIP_ID_COLUMNS, "lines_before"]
        )

    successful_extracts = {month: batch for month, batch in extracts.items() if batch}
    clear_task = partial(clear_months, store, successful_extracts, input_parts)
    (header_deletion, line_deletion), (headers, lines) = run_in_parallel(
        store.spark, clear_task, flatten_payslips
    )
    return union_all(
        run_in_parallel(
            store.spark,
            partial(
                load_table,
                SETTLEMENTS,
                headers,
                "headers_before",
                "created_at",
                header_deletion,
            ),
            partial(
                load_table,
                SETTLEMENT_ITEMS,
                lines,
                "lines_before + pos",
                "create_at",
                line_deletion,
            ),
        )
    )


def replace_payroll_month(
    spark: SparkSession,
    source: Source,
    run_date: date = DEFAULT_RUN_DATE,
    month: date | None = None,
) -> DataFrame:
    """Reload one month from its latest successful extract; defaults to the month before the run date.

    Returns every stored header with a `reloaded` flag and its line count.
    """
    month = month.replace(day=1) if month else previous_month(run_date)
    with open_transaction(spark, source) as store:
        feed = store.read(PAYROLL_FEED).filter(col("load_period") == month)
        extracts = get_latest_successful_extracts(feed)
        if extracts.get(month):
            replace_months(store, feed, extracts, run_date)
        store.report(
            "replace_payroll_month",
            month=str(month),
            reloaded=bool(extracts.get(month)),
        )
    line_counts = (
        store.read_or_empty(SETTLEMENT_ITEMS).groupBy("liquidacion_id").count()
    )
    headers = lookup(store.read_or_empty(SETTLEMENTS), line_counts, "liquidacion_id")
    return headers.withColumns(
        {
            "reloaded": col("load_period").eqNullSafe(month)
            & bool(extracts.get(month)),
            "item_count": coalesce("count", lit(0)),
        }
    ).drop("id", "created_at", "load_period", "raw_payload", "record_no", "count")


def backfill_payroll(
    spark: SparkSession,
    source: Source,
    run_date: date = DEFAULT_RUN_DATE,
    first_month: date = FIRST_MONTH,
) -> DataFrame:
    """Load every month from `first_month` through the run date, and return each month's outcome and metrics.

    The tables start empty unless they already exist in the output. A month whose extracts all failed
    is not written and does not block the others.
    """
    months = month_series(first_month, run_date)
    with open_transaction(spark, source) as store:
        store.create(SETTLEMENTS)
        store.create(SETTLEMENT_ITEMS)
        feed = store.read(PAYROLL_FEED).filter(
            col("load_period").between(first_month.replace(day=1), run_date)
        )
        extracts = {
            month: batch
            for month, batch in get_latest_successful_extracts(feed).items()
            if month in months
        }
        rejected_df = replace_months(store, feed, extracts, run_date)
        outcomes = [
            (
                "loaded"
                if extracts.get(month)
                else "failed" if month in extracts else "empty"
            )
            for month in months
        ]
        store.report(
            "backfill_payroll",
            **{name: outcomes.count(name) for name in ("loaded", "empty", "failed")},
        )

    loaded_months = [str(month) for month, batch in extracts.items() if batch]
    outcomes_df = create_small_df(
        spark,
        "load_period date, outcome string, batch_date date",
        zip(months, outcomes, map(extracts.get, months)),
    )
    combined_df = union_all(
        [
            store.read_parts(SETTLEMENTS, loaded_months).select(
                "load_period", "ingreso_bruto", lit(1).alias("header")
            ),
            store.read_parts(SETTLEMENT_ITEMS, loaded_months).select(
                "load_period", lit(1).alias("line")
            ),
            rejected_df,
        ]
    )
    metrics_df = combined_df.groupBy("load_period").agg(
        count("header").alias("headers"),
        count_if(col("table") == SETTLEMENTS.name).alias("rejected_headers"),
        count("line").alias("lines"),
        count_if(col("table") == SETTLEMENT_ITEMS.name).alias("rejected_lines"),
        total("ingreso_bruto").alias("gross"),
    )
    return outcomes_df.join(metrics_df, "load_period", "left").fillna(0)


def flatten_settlements(spark: SparkSession, source: Source) -> DataFrame:
    """Return one typed header per fetched payslip across all extracts, with its validation `error`, if any."""
    payslips = read_table(spark, source, PAYROLL_FEED).filter(
        col("fetch_error").isNull()
    )
    headers = build_payslip_headers(
        payslips, ["batch_date", *PAYSLIP_ID_COLUMNS], feed_record_json()
    )
    return cast_and_validate(headers, SETTLEMENTS).drop("raw_payload", "payload")


def explode_settlement_items(spark: SparkSession, source: Source) -> DataFrame:
    """Return one typed row per line of every fetched payslip across all extracts, without validation."""
    payslips = read_table(spark, source, PAYROLL_FEED).filter(
        col("fetch_error").isNull()
    )
    lines = explode_payslip_lines(payslips, PAYSLIP_ID_COLUMNS)
    return lines.select(
        "seq", (col("pos") + 1).alias("line_no"), *lines.drop("seq", "pos").columns
    )
