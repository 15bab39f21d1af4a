"""Tests for merges into range-partitioned tables: results are correct and cost scales with the batch size."""

import random
from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, lit, struct, when

from crewledger import Warehouse, session
from crewledger.loads.changes import detect_changes, apply_changes
from crewledger.loads.incidents import DELETED_INCIDENTS, sync_incidents
from crewledger.loads.reconcile import soft_delete_absent_employees
from crewledger.loads.vacations import sync_vacations
from crewledger.schemas import API_PAGES, EMPLOYEES, INCIDENT_FEED, INCIDENTS, VACATIONS
from crewledger.session import create_small_df
from crewledger.sources.key_ranges import KeyRanges
from crewledger.sources.manifest import WriteConflict
from crewledger.table import Field, Table
from tests.support import (
    TODAY,
    employee,
    make_df,
    make_incident_record,
    make_response,
    make_snapshot_record,
    values,
    work_done,
)

NOTES = Table(
    "notes", [Field("id", "bigint"), Field("text")], key=["id"], range_rows=1000
)


def merge(store, text_by_id):
    """Upsert the given texts into the notes table by id. A value of None deletes the row."""
    batch_df = create_small_df(store.spark, NOTES.ddl, text_by_id.items())
    after_image = when(col("text").isNotNull(), struct("id", "text"))
    with store.update() as txn:
        return apply_changes(
            txn, NOTES, detect_changes(txn, NOTES, batch_df, after_image)
        )


def count_rows_written_since(store, table, previous_partitions):
    new_paths = set(store.parts(table).values()) - set(previous_partitions.values())
    return store.spark.read.parquet(*new_paths).count() if new_paths else 0


def test_ranges_are_balanced_for_sparse_keys(spark):
    df = spark.range(4000).selectExpr("if(id < 3000, id - 50, id * id * id * id) as id")
    ranges = KeyRanges.cut(NOTES, df)
    row_counts = dict(df.groupBy(ranges.low).count().collect())
    assert (len(row_counts), ranges.rows) == (20, 4000)
    assert row_counts == pytest.approx(ranges.sizes, rel=0.03)
    selected_bounds = [
        lower_bound
        for i, lower_bound in enumerate(sorted(row_counts))
        if i in (0, 4, 5, 6, 19)
    ]
    assert values(df.filter(ranges.within(selected_bounds))) == values(
        df.filter(ranges.low.isin(selected_bounds))
    )


@pytest.mark.parametrize(
    "broadcast_rows", [session.BROADCAST_ROWS, 0], ids=["few changes", "many changes"]
)
def test_merges_match_dict_reference_model(
    spark, tmp_path, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(session, "BROADCAST_ROWS", broadcast_rows)
    rng, expected = random.Random(1), {key: "stored" for key in range(0, 300, 3)}
    store = Warehouse(
        spark,
        {NOTES.name: create_small_df(spark, NOTES.ddl, expected.items())},
        tmp_path,
    )
    batches = [
        {-(2**63): "lowest", 2**63 - 1: "highest", 150: None, 151: None},
        {2**63 - offset: "closer than a double can tell" for offset in range(2, 70)},
        dict.fromkeys(range(120)),
        {
            key: rng.choice([None, "stored", "new"])
            for key in rng.sample(range(-50, 400), 200)
        },
    ]
    for batch in batches:
        expected = {key: text for key, text in (expected | batch).items() if text}
        assert merge(store, batch)["rows"] == len(expected)
        assert values(store.read(NOTES)) == sorted(expected.items())
    store.take_over(NOTES)
    assert values(Warehouse(spark, output=tmp_path).read(NOTES)) == sorted(
        expected.items()
    )


def test_first_merge_partitions_an_unpartitioned_table(spark, tmp_path):
    store = Warehouse(spark, output=tmp_path)
    store.replace(
        replace(NOTES, range_rows=None), spark.range(64).withColumn("text", lit("old"))
    )
    assert merge(store, {64: "new"})["rows"] == store.read(NOTES).count() == 65
    assert len(store.parts(NOTES)) == 4


def test_concurrent_merges_conflict_even_in_different_ranges(spark, tmp_path):
    store = Warehouse(spark, output=tmp_path)
    merge(store, dict.fromkeys(range(40), "old"))
    with pytest.raises(WriteConflict), store.update() as txn:
        merge(txn, {0: "lost"})
        merge(store, {39: "kept"})
    assert values(store.read(NOTES).filter("text != 'old'")) == [(39, "kept")]


def copy_table_and_get_latest_rows(spark, data_dir, output_dir, table):
    """Copy a table to the output directory. Return its rows keyed by id, and the 1% of rows with the highest ids."""
    store = Warehouse(spark, data_dir / "sf0.01", output_dir)
    store.take_over(table)
    rows_by_id = {row.id: row.asDict() for row in store.read(table).collect()}
    return rows_by_id, [
        rows_by_id[key] for key in sorted(rows_by_id)[-len(rows_by_id) // 100 :]
    ]


def test_updating_latest_vacations_rewrites_at_most_10_percent_and_rerun_is_noop(
    spark, data_dir, tmp_path
):
    existing_rows, latest_rows = copy_table_and_get_latest_rows(
        spark, data_dir, tmp_path, VACATIONS
    )
    updates = [{"id": row["id"], "status": "moved"} for row in latest_rows]
    store = Warehouse(
        spark,
        {
            API_PAGES.name: make_df(
                spark, API_PAGES, [make_response(1, "vacations", updates)]
            )
        },
        tmp_path,
    )
    expected = {key: row["status"] for key, row in existing_rows.items()} | {
        row["id"]: "moved" for row in updates
    }
    for min_rows, max_rows in ((len(updates), len(existing_rows) / 10), (0, 0)):
        previous_partitions = store.parts(VACATIONS)
        assert values(sync_vacations(spark, store), "id", "status") == sorted(
            expected.items()
        )
        assert (
            min_rows
            <= count_rows_written_since(store, VACATIONS, previous_partitions)
            <= max_rows
        )


def test_updating_latest_incidents_rewrites_at_most_10_percent_and_rerun_is_noop(
    spark, data_dir, tmp_path
):
    existing_rows, latest_rows = copy_table_and_get_latest_rows(
        spark, data_dir, tmp_path, INCIDENTS
    )
    updates = [
        make_incident_record(row["id"], row["id"], 7, None, None, status="moved")
        for row in latest_rows
    ]
    inputs = {
        "incident_feed": make_df(spark, INCIDENT_FEED, updates),
        "employees": make_df(spark, EMPLOYEES, [employee(7)]),
    }
    store = Warehouse(spark, inputs, tmp_path)
    expected = {key: row["status"] for key, row in existing_rows.items()} | {
        row["id"]: "moved" for row in updates
    }
    for min_rows, max_rows in ((len(updates), len(existing_rows) / 10), (0, 0)):
        previous_partitions = store.parts(INCIDENTS)
        assert values(sync_incidents(spark, store), "id", "status") == sorted(
            expected.items()
        )
        rows_written = count_rows_written_since(store, INCIDENTS, previous_partitions)
        assert (
            min_rows <= rows_written <= max_rows
            and rows_written == store.note("sync_incidents")["rewritten"]
        )


def test_large_scattered_batch_shuffle_scales_with_batch_size(
    spark, tmp_path, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(session, "BROADCAST_ROWS", 0)
    num_rows = 40_000
    store = Warehouse(spark, output=tmp_path)
    store.replace(NOTES, spark.range(num_rows).withColumn("text", lit("old")))
    batch = {key: "new" if key % 2 else None for key in range(0, num_rows + 2000, 199)}
    with work_done(spark) as metrics:
        merge_stats = merge(store, batch)
    expected = {
        key: text
        for key, text in (dict.fromkeys(range(num_rows), "old") | batch).items()
        if text
    }
    assert dict(store.read(NOTES).collect()) == expected and merge_stats[
        "rows"
    ] == merge_stats["rewritten"] == len(expected)
    assert metrics["shuffled"] < 12 * len(batch) < num_rows / 10


def test_untouched_history_is_not_shuffled(spark, tmp_path, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    feed_records = [
        make_incident_record(n, 10**6 + n, n % 3 + 1, TODAY - timedelta(n % 7), TODAY)
        for n in range(1, 200)
    ]
    shuffle_counts = []
    for num_rows in (20_000, 40_000):
        # Skewed history: one employee has a third of the rows, and three early leaves are still open-ended.
        history_df = spark.range(1, num_rows).selectExpr(
            "id",
            "if(id % 3 = 0, 1, id % 500) as employee_id",
            "date_add('2015-01-01', int(id % 3000)) as start_date",
            "if(id < 4, date'2099-12-31', date_add(start_date, int(id % 29))) as end_date",
        )
        employees_df = make_df(spark, EMPLOYEES, [employee(n) for n in (1, 2, 3)])
        inputs = {
            "incidents": history_df,
            "incident_feed": make_df(spark, INCIDENT_FEED, feed_records),
            "employees": employees_df,
        }
        store = Warehouse(spark, inputs, tmp_path / str(num_rows))
        with work_done(spark) as metrics:
            sync_incidents(spark, store)
        assert values(store.read(DELETED_INCIDENTS).filter("seq is null"), "id") == [
            1,
            2,
            3,
        ]
        shuffle_counts.append(metrics["shuffled"])
    assert 0 < shuffle_counts[1] <= 1.02 * shuffle_counts[0] < 20 * len(feed_records)


@pytest.mark.parametrize("listed", [1, 10], ids=["blocked", "nobody absent"])
def test_soft_delete_skips_write_when_no_rows_are_marked(spark, warehouse, listed):
    store = warehouse(
        employees=[employee(n) for n in range(10)],
        employee_feed=[make_snapshot_record(n, n) for n in range(listed)],
    )
    assert values(soft_delete_absent_employees(spark, store), "marked") == [False] * 10
    assert store.parts(EMPLOYEES) == {}
