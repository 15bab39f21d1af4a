"""Medical leaves, absences and permissions, consolidated into one table of incidents.

The source corrects a leave by sending a shorter one under a new id. Records are therefore applied in
`seq` order, and each *supersedes* (deletes) the employee's other incidents whose date range contains
its own. The deletion is not reverted if the superseding record is itself replaced later.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    expr,
    inline,
    least,
    lit,
    lower,
    sort_array,
    struct,
    when,
)

from crewledger.clock import DEFAULT_RUN_DATE
from crewledger.functions.parsing import as_date, as_local_time, as_truncated
from crewledger.functions.periods import inclusive_days
from crewledger.functions.text import clean_text, first_non_empty
from crewledger.functions.totals import total
from crewledger.loads.changes import classify_change, detect_changes, apply_changes
from crewledger.loads.keyed_load import save_validated_batch
from crewledger.operators.containment import (
    MIN_SEQ,
    RANGE_COLUMNS,
    find_containing_ranges,
    max_over_contained_ranges,
    find_last_contained_seq,
    find_next_contained_seq,
)
from crewledger.operators.keyed import (
    INSERTED,
    UPDATED,
    get_latest_records,
    lookup,
    union_all,
)
from crewledger.operators.ordering import (
    apply_by_group_size,
    build_id_buckets,
    add_running_aggregates,
    running_min,
)
from crewledger.operators.staff import select_by_employee_id
from crewledger.operators.validation import cast_and_validate, is_valid
from crewledger.schemas import EMPLOYEES, INCIDENT_FEED, INCIDENTS
from crewledger.session import (
    MaterializedResult,
    run_in_parallel,
    materialize,
    hint_shuffle_if_large,
)
from crewledger.sources.dead_letters import file_dead_letters
from crewledger.sources.warehouse import (
    Source,
    Warehouse,
    read_tables,
    open_transaction,
)
from crewledger.table import Field, Table

DROPPED = "dropped"
SKIPPED = "skipped"
REJECTED = "rejected"
ACCEPTED = "accepted"

# The three feeds in processing order, each mapped to the field that holds its incident type.
INCIDENT_TYPE_FIELDS = {
    "licences": "licence_type",
    "absences": "absence_type_code",
    "permissions": "permission_type_code",
}
_FALLBACK_TYPE_FIELDS = (
    "type_permission",
    "permission_type_code",
    "licence_type",
    "absence_type_code",
)

# Archive of the last version of each deleted incident. `seq` is set only if that version arrived in the same load.
DELETED_INCIDENTS = Table(
    "deleted_incidents", [*INCIDENTS.fields, Field("seq", "bigint")]
)

# Maximum batches per pass. Each batch adds a column to the containment search and a version to an id's row.
MAX_BATCHES = 16


def has_id(name: str) -> Column:
    """Check whether an id column is set; the source sends 0 for a missing id."""
    return col(name).isNotNull() & (col(name) != 0)


def normalize_incidents(feed: DataFrame) -> DataFrame:
    """Normalize records from all feeds to the `incidents` columns, plus `seq` and `batch_date`."""
    incident_type = first_non_empty(*_FALLBACK_TYPE_FIELDS)
    for name, field in INCIDENT_TYPE_FIELDS.items():
        incident_type = when(lower("feed") == name, col(field)).otherwise(incident_type)
    text_columns = {
        "day_percent": "day_percent",
        "type_permission": incident_type,
        "status": "status",
    }
    parsed_df = feed.withColumns(
        {name: as_date(name) for name in ("start_date", "end_date")}
    )
    return parsed_df.withColumns(
        {
            **{
                name: clean_text(value, INCIDENTS.field(name).limit)
                for name, value in text_columns.items()
            },
            "days_count": coalesce(
                as_truncated("days_count"), inclusive_days("start_date", "end_date")
            ),
            "created_at": as_local_time(
                first_non_empty("created_at", "requested_at", "approved_at")
            ),
        }
    ).select("seq", "batch_date", *INCIDENTS.columns)


def flag_known_employees(records: DataFrame, employees: DataFrame) -> DataFrame:
    """Add `is_known`: whether the record's employee exists in `employees`, regardless of status."""
    flagged_df = lookup(
        records,
        select_by_employee_id(employees, lit(True).alias("is_known")),
        "employee_id",
    )
    return flagged_df.withColumn("is_known", col("is_known").isNotNull())


def classify_incidents(feed: DataFrame, employees: DataFrame) -> DataFrame:
    """Deduplicate, cast and validate the feed, and assign each record an `outcome`."""
    records = flag_known_employees(
        cast_and_validate(normalize_incidents(feed.distinct()), INCIDENTS), employees
    )
    outcome = (
        when(~(has_id("id") & has_id("employee_id")), DROPPED)
        .when(~col("is_known"), SKIPPED)
        .when(~is_valid(), REJECTED)
        .otherwise(ACCEPTED)
    )
    return records.withColumn("outcome", outcome).drop("is_known")


def _excluded_record_counts() -> dict[str, Column]:
    return {
        name: count_if(col("outcome") == name) for name in (DROPPED, SKIPPED, REJECTED)
    }


def _drop_incomplete_ranges(rows: DataFrame) -> DataFrame:
    return rows.dropna(subset=RANGE_COLUMNS)


def _find_containing_stored_rows(
    store: Warehouse, incoming_df: DataFrame
) -> tuple[DataFrame, int]:
    """Return the `id` and range of stored rows that contain an incoming range, and the incoming row count.

    The stored table is only scanned: four columns, filtered to rows ending on or after the earliest incoming end date.
    """
    incoming_count, min_end_date = incoming_df.agg(
        F.count("*"), F.min("end_date")
    ).first()
    candidates_df = (
        store.read_or_empty(INCIDENTS)
        .select("id", *RANGE_COLUMNS)
        .filter(col("end_date") >= lit(min_end_date))
    )
    return (
        find_containing_ranges(
            _drop_incomplete_ranges(candidates_df), incoming_df, incoming_count
        ),
        incoming_count,
    )


def _compute_changes(store: Warehouse, records: DataFrame) -> DataFrame:
    """Return each affected id with its latest record, if any, as `sent`, and a `superseded` flag.

    A stored row is superseded if it contains any incoming record; an id's latest record, if it contains a later one.
    """
    incoming_df = _drop_incomplete_ranges(records)
    containing_df, incoming_count = _find_containing_stored_rows(store, incoming_df)
    latest_df = get_latest_records(
        records.select(*INCIDENTS.columns, "seq"), ["id"], ["seq"]
    )
    updates_df = lookup(
        latest_df,
        hint_shuffle_if_large(find_last_contained_seq(incoming_df, incoming_count)),
        RANGE_COLUMNS,
    ).select(
        "id",
        "seq",
        struct(*INCIDENTS.columns).alias("sent"),
        expr("coalesce(seq < inside_seq, false)").alias("superseded"),
    )
    return updates_df.join(containing_df.select("id"), "id", "full").fillna(
        True, ["superseded"]
    )


def _change_counts() -> dict[str, Column]:
    is_incoming = col("sent").isNotNull()
    is_stored = col("before").isNotNull()
    return {
        INSERTED: count_if(is_incoming & ~is_stored),
        UPDATED: count_if(is_incoming & is_stored),
        "superseded": count_if("superseded"),
    }


def _archive_deleted_incidents(store: Warehouse, changes_df: DataFrame) -> None:
    deleted_df = changes_df.filter("superseded").select(
        coalesce("sent", "before").alias("row"), "seq"
    )
    store.append(DELETED_INCIDENTS, deleted_df.select("row.*", "seq"))


def merge_incidents(store: Warehouse, records: DataFrame) -> MaterializedResult:
    """Merge typed records into `incidents` as if applied sequentially, rewriting only changed key ranges.

    Returns each changed `id` with its `before` and `after` rows and its `change` type, plus the load
    metrics. Superseded rows are archived in `deleted_incidents`, unless the table is unchanged.
    """
    final_row = when(~col("superseded"), col("sent"))
    changes = detect_changes(
        store,
        INCIDENTS,
        _compute_changes(store, records),
        final_row,
        **_change_counts(),
    )
    write_tasks = [lambda: apply_changes(store, INCIDENTS, changes)]
    if changes.measures["superseded"] and changes.measures["changed"]:
        write_tasks.append(lambda: _archive_deleted_incidents(store, changes.rows))
    write_metrics = run_in_parallel(store.spark, *write_tasks)[0]
    net_changes_df = changes.rows.filter("change is not null").select(
        "id", "before", "after", "change"
    )
    return MaterializedResult(net_changes_df, changes.measures | write_metrics)


def _collect_versions(
    store: Warehouse, records: DataFrame, batches: Sequence[date]
) -> DataFrame:
    """Return each affected id with its latest record per batch as `versions`, oldest first.

    A version's `ends` is the first batch with a later record contained in its range; that batch supersedes
    the version if it is still current. `stored_ends` is the equivalent for the stored row.
    """
    incoming_df = _drop_incomplete_ranges(records)
    batch_date = col("batch_date")
    containing_df, incoming_count = _find_containing_stored_rows(store, incoming_df)
    containing_df, containing_counts = materialize(containing_df)
    batch_by_column = {f"inside_{index}": batch for index, batch in enumerate(batches)}
    seq_exprs = {
        name: when(batch_date == batch, col("seq"))
        for name, batch in batch_by_column.items()
    }
    contained_seqs_df = max_over_contained_ranges(
        union_all([incoming_df, containing_df]),
        incoming_count + containing_counts["rows"],
        **seq_exprs,
    )

    def batch_if_superseded(name: str, batch: date) -> Column:
        precedes_batch = batch_date.isNull() | (batch_date < batch)
        has_later_record = (batch_date == batch) & (col("seq") < col(name))
        return when(col(name).isNotNull() & (precedes_batch | has_later_record), batch)

    latest_df = get_latest_records(
        records.select(*INCIDENTS.columns, "seq", "batch_date"),
        ["id", "batch_date"],
        ["seq"],
    )
    joined_df = lookup(
        union_all([latest_df, containing_df]),
        hint_shuffle_if_large(contained_seqs_df),
        RANGE_COLUMNS,
    )
    versions_df = joined_df.withColumn(
        "ends",
        coalesce(
            *(
                batch_if_superseded(name, batch)
                for name, batch in batch_by_column.items()
            )
        ),
    )
    version = struct(
        "batch_date", "seq", "ends", struct(*INCIDENTS.columns).alias("row")
    )
    return versions_df.groupBy("id").agg(
        sort_array(collect_list(when(batch_date.isNotNull(), version))).alias(
            "versions"
        ),
        F.min(when(batch_date.isNull(), col("ends"))).alias("stored_ends"),
    )


def _compute_changes_by_batch(versions_df: DataFrame) -> DataFrame:
    """Expand each id's `versions` and stored `before` row into one row per batch that upserts or supersedes it."""
    stored_version = "named_struct('batch_date', date(null), 'seq', bigint(null), 'ends', stored_ends, 'row', before)"
    aligned_df = versions_df.selectExpr(
        "id", f"concat(array({stored_version}), versions) as old", "versions as new"
    )
    transitions_df = aligned_df.select("id", inline(arrays_zip("old", "new")))
    delete_fields = "if(old.ends = old.batch_date or old.ends >= new.batch_date, null, old.ends), null, old.row, null, true"
    before_row = "if(old.ends < new.batch_date, null, old.row)"
    upsert_fields = (
        f"new.batch_date, new.seq, {before_row}, new.row, new.ends <=> new.batch_date"
    )
    changes_df = transitions_df.selectExpr(
        "id",
        f"stack(2, {delete_fields}, {upsert_fields}) as (batch_date, seq, before, sent, superseded)",
    )
    changes_df = changes_df.filter("batch_date is not null").withColumn(
        "after", when(~col("superseded"), col("sent"))
    )
    return changes_df.withColumn("change", classify_change())


def _count_by_batch(
    rows: DataFrame, batches: Sequence[date], /, **counts: Column
) -> dict[date, dict[str, int]]:
    aggregated_rows = rows.groupBy("batch_date").agg(*counts.values()).collect()
    counts_by_batch = {
        batch: dict(zip(counts, values)) for batch, *values in aggregated_rows
    }
    return {
        batch: counts_by_batch.get(batch, dict.fromkeys(counts, 0)) for batch in batches
    }


def merge_incident_batches(
    store: Warehouse, records: DataFrame, batches: Sequence[date]
) -> MaterializedResult:
    """Merge several batches as `merge_incidents` would in sequence, reading and writing `incidents` once.

    `batches` lists the records' batch dates, oldest first. Returns the changes per `batch_date` and
    `id`, and the metrics by date. All `rewritten` rows are attributed to the last batch.
    """
    final_row = expr(
        "if(try_element_at(versions, -1).ends is null, try_element_at(versions, -1).row, null)"
    )
    changes = detect_changes(
        store, INCIDENTS, _collect_versions(store, records, batches), final_row
    )
    batch_changes_df = _compute_changes_by_batch(changes.rows)

    def count_and_archive() -> dict[date, dict[str, int]]:
        row_delta = F.count("after") - F.count("before")
        counts = _count_by_batch(
            batch_changes_df,
            batches,
            changed=F.count("change"),
            growth=row_delta,
            **_change_counts(),
        )
        if batches_to_archive := [
            batch
            for batch in batches
            if counts[batch]["superseded"] and counts[batch]["changed"]
        ]:
            _archive_deleted_incidents(
                store,
                batch_changes_df.filter(col("batch_date").isin(batches_to_archive)),
            )
        return counts

    write_metrics, batch_metrics = run_in_parallel(
        store.spark, lambda: apply_changes(store, INCIDENTS, changes), count_and_archive
    )
    for batch in reversed(batches):
        batch_metrics[batch] |= write_metrics
        write_metrics = {
            "rows": write_metrics["rows"] - batch_metrics[batch].pop("growth"),
            "rewritten": 0,
        }
    net_changes_df = batch_changes_df.filter("change is not null").select(
        "batch_date", "id", "before", "after", "change"
    )
    return MaterializedResult(
        net_changes_df, {str(batch): batch_metrics[batch] for batch in batches}
    )


def load_incidents(
    store: Warehouse, feed: DataFrame, run_date: date, batches: Sequence[date] = ()
) -> MaterializedResult:
    """Validate raw records, merge accepted ones with `merge_incidents` and dead-letter rejected ones.

    If `batches` is given, uses `merge_incident_batches` instead and reports metrics per batch.
    """
    records, counts = save_validated_batch(
        store,
        INCIDENTS,
        classify_incidents(feed, store.read(EMPLOYEES)),
        **_excluded_record_counts(),
    )
    accepted_df = records.filter(col("outcome") == ACCEPTED)
    write_tasks = [
        lambda: (
            merge_incident_batches(store, accepted_df, batches)
            if batches
            else merge_incidents(store, accepted_df)
        )
    ]
    if counts[REJECTED]:
        rejected_df = records.filter(col("outcome") == REJECTED)
        write_tasks.append(
            lambda: file_dead_letters(store, rejected_df, INCIDENTS, run_date)
        )
    changes = run_in_parallel(store.spark, *write_tasks)[0]
    if not batches:
        store.report(
            "sync_incidents", received=counts.pop("rows"), **counts, **changes.measures
        )
        return changes
    for batch, batch_counts in _count_by_batch(
        records, batches, received=F.count("*"), **_excluded_record_counts()
    ).items():
        changes.measures[str(batch)] |= batch_counts
        store.report("sync_incidents", **changes.measures[str(batch)])
    return changes


def sync_incidents(
    spark: SparkSession, source: Source, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Merge the incident feed into `incidents`, deleting superseded rows, and return the table."""
    with open_transaction(spark, source) as store:
        load_incidents(store, store.read(INCIDENT_FEED), run_date)
        return store.read(INCIDENTS)


def find_ended_versions(stored_df: DataFrame, records: DataFrame) -> DataFrame:
    """Return the stored rows and incoming records that a later record supersedes or overwrites.

    `ended_at` is the later record's `seq`. `superseded` is true for a deletion and false for an overwrite.
    """

    def add_next_seq(rows: DataFrame, buckets: Sequence[Column]) -> DataFrame:
        return add_running_aggregates(
            rows, ["id"], [desc("seq")], buckets, next_seq=running_min(col("seq"))
        )

    records = records.select("id", *RANGE_COLUMNS, "seq")
    first_seq_df = records.groupBy("id").agg(F.min("seq").alias("next_seq"))
    stored_versions_df = stored_df.select(
        "id", *RANGE_COLUMNS, lit(MIN_SEQ).alias("seq")
    ).join(first_seq_df, "id", "left")
    incoming_versions_df, next_contained_df = run_in_parallel(
        stored_df.sparkSession,
        lambda: apply_by_group_size(
            records, ["id"], build_id_buckets("seq", falling=True), add_next_seq
        ),
        lambda: find_next_contained_seq(
            _drop_incomplete_ranges(stored_df), _drop_incomplete_ranges(records)
        ),
    )
    versions_df = lookup(
        stored_versions_df.unionByName(incoming_versions_df),
        next_contained_df,
        [*RANGE_COLUMNS, "seq"],
    )
    ended_df = versions_df.withColumn(
        "ended_at", least("next_seq", "inside_seq")
    ).dropna(subset=["ended_at"])
    is_superseded = ~col("ended_at").eqNullSafe(col("next_seq"))
    return ended_df.select(
        "id", *RANGE_COLUMNS, "seq", "ended_at", is_superseded.alias("superseded")
    )


def consolidate_incidents(spark: SparkSession, source: Source) -> DataFrame:
    """Return the records of all three feeds in one typed schema, with the `outcome` a load would assign."""
    feed, employees = read_tables(spark, source, INCIDENT_FEED, EMPLOYEES)
    return classify_incidents(feed, employees).drop("error", "payload")


def superseded_incidents(spark: SparkSession, source: Source) -> DataFrame:
    """Return each incident that loading the feed would delete, with the record that supersedes it."""
    feed, stored_df, employees = read_tables(
        spark, source, INCIDENT_FEED, INCIDENTS, EMPLOYEES
    )
    records = materialize(classify_incidents(feed, employees)).rows.filter(
        col("outcome") == ACCEPTED
    )
    deleted_df = (
        find_ended_versions(stored_df, records)
        .filter("superseded")
        .selectExpr("id", *RANGE_COLUMNS, "ended_at as by_seq")
    )
    superseding_df = records.selectExpr(
        *(f"{name} as by_{name}" for name in ("seq", "id", "start_date", "end_date"))
    )
    return lookup(deleted_df, superseding_df, "by_seq")


def incident_load_metrics(spark: SparkSession, source: Source) -> DataFrame:
    """Compute load metrics per batch as if the records were applied sequentially. Nothing is written.

    A record counts as updated if its id is in the table at that point, and as inserted otherwise,
    including when the id existed earlier and has since been superseded.
    """
    feed, stored_df, employees = read_tables(
        spark, source, INCIDENT_FEED, INCIDENTS, EMPLOYEES
    )
    records = materialize(classify_incidents(feed, employees)).rows
    outcome = col("outcome")
    counts_by_seq_df = (
        find_ended_versions(stored_df, records.filter(outcome == ACCEPTED))
        .groupBy(col("ended_at").alias("seq"))
        .agg(
            count_if("superseded").alias("deletions"),
            count_if(~col("superseded")).alias("overwrites"),
        )
    )
    return (
        records.join(counts_by_seq_df, "seq", "left")
        .groupBy("batch_date")
        .agg(
            F.count("*").alias("received"),
            *(count.alias(name) for name, count in _excluded_record_counts().items()),
            (count_if(outcome == ACCEPTED) - total("overwrites")).alias("inserted"),
            total("overwrites").alias("updated"),
            total("deletions").alias("superseded"),
        )
    )
