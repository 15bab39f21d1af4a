"""Streaming jobs over the incident feed, whose files arrive in `seq` order.

Every nightly batch rereads the last week, so most records are duplicates or corrections of earlier
ones. Previously seen records are tracked in Spark's state store, so a micro-batch emits only new
data and reads only the output partitions that it affects.
"""

from __future__ import annotations

from datetime import date
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    current_timestamp,
    date_add,
    datediff,
    lit,
    lower,
    max_by,
    min_by,
    struct,
    when,
    window,
)

from crewledger.clock import DEFAULT_RUN_DATE
from crewledger.functions.parsing import as_date
from crewledger.functions.text import fold_label
from crewledger.functions.totals import total
from crewledger.loads.changes import classify_change, detect_changes, apply_changes
from crewledger.loads.incidents import MAX_BATCHES, has_id, load_incidents
from crewledger.operators.keyed import earliest, lookup, union_all
from crewledger.operators.staff import select_by_employee_id
from crewledger.schemas import EMPLOYEES, INCIDENT_FEED, INCIDENTS
from crewledger.session import materialize
from crewledger.sources.warehouse import Source, Warehouse, open_warehouse
from crewledger.streaming.runner import (
    FileStreamSource,
    process_available_batches,
    deduplicate_stream_by_key,
    deduplicate_stream,
    read_file_stream,
)
from crewledger.table import DEFAULT_ROWS_PER_RANGE, Field, Table, fields

PENDING = "pending"
DECISIONS = ("approved", "rejected")

INCIDENT_CHANGES = Table(
    "incident_changes",
    [
        Field("batch_date", "date"),
        Field("id", "bigint"),
        *fields(INCIDENTS.row_type, "before", "after"),
    ],
    key=["batch_date", "id"],
    filed_by="batch_date",
)

FIRST_SEEN_INCIDENTS = Table(
    "first_seen_incidents",
    [
        *fields("bigint", "id", "seq"),
        Field("batch_date", "date"),
        Field("feed"),
        Field("employee_id", "bigint"),
        *fields("date", "start_date", "end_date"),
        Field("area_id", "bigint"),
        Field("rut_boss"),
    ],
    key=["id"],
)

INCIDENT_DECISIONS = Table(
    "incident_decisions",
    [
        *fields("bigint", "id", "employee_id", "pending_seq"),
        Field("pending_since", "date"),
        Field("decision"),
        Field("decided_on", "date"),
    ],
    key=["id"],
    range_rows=DEFAULT_ROWS_PER_RANGE,
)

TRAILING_WEEK = Table(
    "incident_trailing_week",
    [
        Field("window_start", "date"),
        Field("area_id", "bigint"),
        Field("window_end", "date"),
        *fields("bigint", "incidents", "people"),
    ],
    key=["window_start", "area_id"],
    filed_by="trunc(window_start, 'quarter')",
)


def stream_incident_sync(
    spark: SparkSession,
    source: Source,
    inbox: FileStreamSource | str,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Apply each micro-batch to `incidents` using the nightly load's rules and return the table.

    Duplicates of records from earlier micro-batches are dropped, since they could undo later corrections.
    """

    def load_batch(txn: Warehouse, batch_df: DataFrame) -> None:
        load_incidents(txn, materialize(batch_df).rows, run_date)

    warehouse = open_warehouse(spark, source)
    process_available_batches(
        warehouse,
        "incident_sync",
        deduplicate_stream(read_file_stream(spark, inbox, INCIDENT_FEED)),
        load_batch,
    )
    return warehouse.read_or_empty(INCIDENTS)


def _merge_into_changelog(
    warehouse: Warehouse, changes: DataFrame, batch: date
) -> None:
    """Add net changes to the changelog, compacting them with any already logged for the same batch."""
    logged_dates = warehouse.parts(INCIDENT_CHANGES)
    # Replaying the changelog by date must reproduce the table, so late data is logged under the newest batch.
    partition = max([str(batch), *logged_dates])
    if partition in logged_dates:
        existing_df = warehouse.read_parts(INCIDENT_CHANGES, [partition]).withColumn(
            "step", lit(0)
        )
        changes_by_id = union_all(
            [existing_df, changes.withColumn("step", lit(1))]
        ).groupBy("id")
        net_changes = changes_by_id.agg(
            min_by("before", "step").alias("before"),
            max_by("after", "step").alias("after"),
        )
        changes = net_changes.filter(classify_change().isNotNull())
    dated_changes = changes.withColumn("batch_date", lit(partition))
    warehouse.replace_parts(
        INCIDENT_CHANGES, INCIDENT_CHANGES.shape(dated_changes), [partition]
    )


def _write_changelog_batches(
    warehouse: Warehouse, changes: DataFrame, batches: list[date]
) -> None:
    """Log the changes of several batches, oldest first. Batches newer than the changelog share a single write."""
    latest_logged_date = max(warehouse.parts(INCIDENT_CHANGES), default="")
    for batch in batches:
        if str(batch) <= latest_logged_date:
            _merge_into_changelog(
                warehouse, changes.filter(col("batch_date") == batch), batch
            )
    if new_batches := [batch for batch in batches if str(batch) > latest_logged_date]:
        warehouse.replace_parts(
            INCIDENT_CHANGES,
            INCIDENT_CHANGES.shape(changes.filter(col("batch_date").isin(new_batches))),
        )


def read_changelog(warehouse: Warehouse, since: date = date.min) -> DataFrame:
    """Return the changes from `since` onward, each with its after image (before image for deletes).

    Downstream replicas apply them in `batch_date` order. Earlier partitions are not read.
    """
    changelog_df = warehouse.read_parts(
        INCIDENT_CHANGES,
        [day for day in warehouse.parts(INCIDENT_CHANGES) if day >= str(since)],
    )
    row_image = coalesce("after", "before")
    value_cols = [
        row_image[name].alias(name) for name in INCIDENTS.columns if name != "id"
    ]
    return changelog_df.select(
        "batch_date", "id", classify_change().alias("change"), *value_cols
    )


def stream_incident_changes(
    spark: SparkSession,
    source: Source,
    inbox: FileStreamSource | str,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Apply each nightly batch to `incidents`, log its net changes and return the changelog.

    An id is `inserted`, `updated` or `deleted` if its row differs before and after the batch. An id
    that is resent unchanged, or inserted and deleted within one batch, is neither logged nor written.
    A nightly batch may span several micro-batches, and a micro-batch may contain several nightly batches.
    """

    def load_batch(txn: Warehouse, batch_df: DataFrame) -> None:
        records, metrics = materialize(batch_df, batches=collect_set("batch_date"))
        for batches in batched(sorted(metrics["batches"]), MAX_BATCHES):
            feed_df = records.filter(col("batch_date").isin(*batches))
            changes, batch_metrics = load_incidents(txn, feed_df, run_date, batches)
            _write_changelog_batches(
                txn,
                changes,
                [batch for batch in batches if batch_metrics[str(batch)]["changed"]],
            )

    warehouse = open_warehouse(spark, source)
    process_available_batches(
        warehouse,
        "incident_changes",
        deduplicate_stream(read_file_stream(spark, inbox, INCIDENT_FEED)),
        load_batch,
    )
    return read_changelog(warehouse)


def stream_first_seen_incidents(
    spark: SparkSession, source: Source, inbox: FileStreamSource | str
) -> DataFrame:
    """Emit the first occurrence of each incident, enriched with the employee's area and manager."""

    def enrich_and_append(txn: Warehouse, batch_df: DataFrame) -> None:
        typed_df = batch_df.withColumns(
            {
                "feed": lower("feed"),
                "start_date": as_date("start_date"),
                "end_date": as_date("end_date"),
            }
        )
        employees = select_by_employee_id(txn.read(EMPLOYEES), "area_id", "rut_boss")
        txn.append(
            FIRST_SEEN_INCIDENTS,
            lookup(materialize(typed_df).rows, employees, "employee_id"),
        )

    warehouse = open_warehouse(spark, source)
    records = read_file_stream(spark, inbox, INCIDENT_FEED).filter(
        has_id("id") & has_id("employee_id")
    )
    events = records.select(
        "id", "seq", "batch_date", "feed", "employee_id", "start_date", "end_date"
    )
    process_available_batches(
        warehouse,
        "first_seen_incidents",
        deduplicate_stream_by_key(events, "id", "seq"),
        enrich_and_append,
    )
    return warehouse.read_or_empty(FIRST_SEEN_INCIDENTS)


def _find_active_lifecycles(statuses: DataFrame) -> DataFrame:
    """Return the ids that a micro-batch may open or decide, each with its first pending record.

    The state for an id is that record and its first decision. If the decision follows the pending record,
    the id is closed and never emitted again. A decision that precedes the pending record does not close it.
    """
    is_pending = col("status") == PENDING
    order_cols = [col("at"), col("seq")]
    statuses_by_id = statuses.withColumn("at", current_timestamp()).groupBy("id")
    state_df = statuses_by_id.agg(
        F.min(when(is_pending, struct(*order_cols, "batch_date", "employee_id"))).alias(
            "opened"
        ),
        F.min(when(~is_pending, struct(*order_cols))).alias("answered"),
        F.max("at").alias("delivered"),
    )
    active_df = state_df.filter(
        "opened is not null and (delivered in (opened.at, answered.at) or answered.seq < opened.seq)"
    )
    return active_df.selectExpr(
        "id",
        "opened.employee_id",
        "opened.seq as pending_seq",
        "opened.batch_date as pending_since",
    )


def stream_incident_decisions(
    spark: SparkSession, source: Source, inbox: FileStreamSource | str
) -> DataFrame:
    """Track each pending incident until it is approved or rejected, and report the days it waited."""

    def upsert_decisions(txn: Warehouse, batch_df: DataFrame) -> None:
        batch_df = materialize(batch_df).rows
        pending_df = batch_df.filter("pending_seq is not null").select(
            active_df.columns
        )
        matched_df = lookup(
            batch_df.select(decision_events.columns),
            pending_df.select("id", "pending_seq"),
            "id",
            "inner",
        )
        decisions = earliest(
            matched_df.filter("seq > pending_seq"), ["id"], ["seq"]
        ).select("id", "decision", "decided_on")
        after_image = when(
            col("before.decision").isNull(), struct(*INCIDENT_DECISIONS.columns)
        )
        updates_df = pending_df.join(decisions, "id", "left")
        changes = detect_changes(
            txn, INCIDENT_DECISIONS, updates_df, after_image.otherwise(col("before"))
        )
        write_metrics = apply_changes(txn, INCIDENT_DECISIONS, changes)
        txn.report(
            "stream_incident_decisions",
            passed_on=changes.measures["rows"],
            **write_metrics,
        )

    warehouse = open_warehouse(spark, source)
    records = read_file_stream(spark, inbox, INCIDENT_FEED).filter(has_id("id"))
    statuses = records.withColumn("status", fold_label("status")).filter(
        col("status").isin(PENDING, *DECISIONS)
    )
    active_df = _find_active_lifecycles(statuses)
    decision_events = statuses.filter(col("status") != PENDING)
    decision_events = decision_events.selectExpr(
        "id", "seq", "status as decision", "batch_date as decided_on"
    )
    process_available_batches(
        warehouse,
        "incident_decisions",
        union_all([active_df, decision_events]),
        upsert_decisions,
    )
    tracked_df = warehouse.read_or_empty(INCIDENT_DECISIONS).drop("pending_seq")
    return tracked_df.withColumn("days_waited", datediff("decided_on", "pending_since"))


def stream_incident_trailing_week(
    spark: SparkSession, source: Source, inbox: FileStreamSource | str
) -> DataFrame:
    """Maintain seven-day sliding window counts of incident starts and distinct employees per area.

    An incident is counted once for each start date it has ever had. Spark's state store tracks what has
    been counted, so each micro-batch emits only increments and updates only the affected quarterly partitions.
    """

    def assign_windows(df: DataFrame) -> DataFrame:
        week_window = window(col("day").cast("timestamp_ntz"), "7 days", "1 day")
        return df.select("employee_id", week_window.alias("week")).selectExpr(
            "employee_id", "date(week.start) as day"
        )

    def sum_counts(df: DataFrame, *keys: str) -> DataFrame:
        return df.groupBy(*keys).agg(
            total("incidents").alias("incidents"), total("people").alias("people")
        )

    def increment_counts(txn: Warehouse, batch_df: DataFrame) -> None:
        batch_df = materialize(batch_df).rows
        new_incidents = assign_windows(batch_df.filter("id is not null")).withColumn(
            "incidents", lit(1)
        )
        new_people = batch_df.filter("id is null").withColumn("people", lit(1))
        # Pre-aggregate to one row per employee and day to limit skew in the join.
        increments = (
            sum_counts(union_all([new_incidents, new_people]), "employee_id", "day")
            .join(select_by_employee_id(txn.read(EMPLOYEES), "area_id"), "employee_id")
            .withColumnRenamed("day", "window_start")
        )
        increments, metrics = materialize(
            sum_counts(increments, *TRAILING_WEEK.key),
            parts=collect_set(TRAILING_WEEK.part),
        )
        counts = sum_counts(
            union_all([txn.read_parts(TRAILING_WEEK, metrics["parts"]), increments]),
            *TRAILING_WEEK.key,
        )
        txn.replace_parts(
            TRAILING_WEEK, counts.withColumn("window_end", date_add("window_start", 6))
        )

    warehouse = open_warehouse(spark, source)
    records = read_file_stream(spark, inbox, INCIDENT_FEED).filter(has_id("id"))
    events = records.select(
        "id", "employee_id", as_date("start_date").alias("day")
    ).dropna()
    # A single stateful operator deduplicates both events and (employee, window) pairs, which have a null id.
    process_available_batches(
        warehouse,
        "incident_trailing_week",
        deduplicate_stream(union_all([events, assign_windows(events)])),
        increment_counts,
    )
    return warehouse.read_or_empty(TRAILING_WEEK)
