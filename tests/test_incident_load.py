"""Test the set-based incident load against a reference model that applies one record at a time."""

import random
from collections import Counter
from datetime import date, timedelta
from itertools import pairwise

import pytest

from crewledger import Warehouse
from crewledger.loads.incidents import (
    DELETED_INCIDENTS,
    incident_load_metrics,
    load_incidents,
    sync_incidents,
)
from crewledger.operators import ordering
from crewledger.plans import catch_up
from crewledger.schemas import DEAD_LETTERS, INCIDENT_FEED, INCIDENTS
from crewledger.sources.landing import get_batch_statuses
from crewledger.streaming.incidents import stream_incident_changes
from tests.support import employee, incident, make_incident_record, jan, values

KEY_AND_DATES = ("id", "employee_id", "start_date", "end_date")
OUTCOME_COLUMNS = (
    "dropped",
    "skipped",
    "rejected",
    "inserted",
    "updated",
    "superseded",
)
KNOWN_EMPLOYEE_IDS = range(1, 25)


@pytest.fixture(scope="module")
def history():
    """Return initial rows and feed records as tuples, plus the table and outcome counts from applying them in order."""
    rng = random.Random(11)

    def make_random_row(incident_id):
        start = jan(rng.randint(1, 28))
        end = (
            None if rng.random() < 0.05 else start + timedelta(days=rng.randint(-1, 12))
        )
        return (
            incident_id,
            (
                1
                if rng.random() < 1 / 3
                else rng.choice([None, 0, 99, *KNOWN_EMPLOYEE_IDS])
            ),
            start,
            end,
        )

    initial_rows = [make_random_row(incident_id) for incident_id in range(1, 150)]
    records = [
        (
            seq,
            jan(seq % 3 + 1),
            rng.random() < 0.03,
            make_random_row(rng.randrange(220)),
        )
        for seq in range(600)
    ]
    table = {row[0]: row for row in initial_rows}
    counts = Counter()
    for _, batch, is_oversized, (incident_id, emp_id, start, end) in records:
        if not incident_id or not emp_id:
            counts[batch, "dropped"] += 1
        elif emp_id not in KNOWN_EMPLOYEE_IDS or is_oversized:
            counts[
                batch, "rejected" if emp_id in KNOWN_EMPLOYEE_IDS else "skipped"
            ] += 1
        else:
            counts[
                batch, "updated" if table.pop(incident_id, None) else "inserted"
            ] += 1
            superseded = [
                n
                for n, emp, s, e in table.values()
                if emp == emp_id and e and end and s <= start and e >= end
            ]
            counts[batch, "superseded"] += len([table.pop(n) for n in superseded])
            table[incident_id] = (incident_id, emp_id, start, end)
    return initial_rows, records, sorted(table.values()), counts


@pytest.fixture
def store(warehouse, history):
    initial_rows, records, _, _ = history
    feed = [
        make_incident_record(
            seq, *row, batch_date=batch, days_count="1e10" if is_oversized else "1"
        )
        for seq, batch, is_oversized, row in records
    ]
    return warehouse(
        employees=[employee(n) for n in KNOWN_EMPLOYEE_IDS],
        incidents=[incident(*row) for row in initial_rows],
        incident_feed=feed + feed[::7],
    )


def test_sync_matches_reference_model_and_is_idempotent(spark, store, history):
    _, _, expected, counts = history
    for _ in range(2):
        assert values(sync_incidents(spark, store), *KEY_AND_DATES) == expected
        assert store.read(DEAD_LETTERS).count() == sum(
            n for (_, name), n in counts.items() if name == "rejected"
        )


@pytest.mark.parametrize("block_bits", [ordering.BLOCK_BITS, 2])
def test_load_metrics_match_reference_model(
    spark, store, history, monkeypatch, block_bits
):
    monkeypatch.setattr(ordering, "BLOCK_BITS", block_bits)
    expected = [
        (jan(day), *(history[3][jan(day), name] for name in OUTCOME_COLUMNS))
        for day in (1, 2, 3)
    ]
    assert (
        values(incident_load_metrics(spark, store), "batch_date", *OUTCOME_COLUMNS)
        == expected
    )


def test_overwritten_record_still_supersedes_enclosing_incidents(spark, warehouse):
    store = warehouse(
        employees=[employee(1)],
        incidents=[incident(1, 1, jan(1), jan(10)), incident(3, 1, jan(4), jan(8))],
        incident_feed=[
            make_incident_record(1, 2, 1, jan(3), jan(5)),
            make_incident_record(
                2,
                2,
                1,
                jan(20),
                jan(21),
                feed="Permissions",
                permission_type_code=" x ",
            ),
            make_incident_record(
                3,
                4,
                1,
                date(2024, 2, 1),
                None,
                feed="other",
                days_count="0.5",
                absence_type_code="z",
            ),
        ],
    )
    merged_df = sync_incidents(spark, store)
    assert values(merged_df, "id", "days_count", "type_permission") == [
        (2, 2, "x"),
        (3, None, None),
        (4, 0, "z"),
    ]
    assert (
        store.note("sync_incidents").items()
        >= {"inserted": 2, "updated": 0, "superseded": 1}.items()
    )


def get_table_snapshots(history):
    """Return the initial table state followed by the state after each of the three batches."""
    initial_rows, records, _, _ = history
    snapshots = [{row[0]: row for row in initial_rows}]
    for day in (1, 2, 3):
        table = dict(snapshots[-1])
        for _, batch, is_oversized, (incident_id, emp_id, start, end) in records:
            if (
                batch == jan(day)
                and incident_id
                and emp_id in KNOWN_EMPLOYEE_IDS
                and not is_oversized
            ):
                superseded = {
                    n
                    for n, emp, s, e, *_ in table.values()
                    if emp == emp_id and e and end and s <= start and e >= end
                }
                table = {n: row for n, row in table.items() if n not in superseded} | {
                    incident_id: (incident_id, emp_id, start, end, 1)
                }
        snapshots.append(table)
    return snapshots


@pytest.mark.parametrize("block_bits", [ordering.BLOCK_BITS, 2])
def test_stream_logs_changes_per_batch_but_writes_table_once(
    spark, store, history, tmp_path, monkeypatch, block_bits
):
    monkeypatch.setattr(ordering, "BLOCK_BITS", block_bits)
    snapshots = get_table_snapshots(history)
    input_dir = str(tmp_path / "inbox")
    expected = [
        (
            jan(day),
            *(old | new)[n][:4],
            "inserted" if n not in old else "updated" if n in new else "deleted",
        )
        for day, (old, new) in enumerate(pairwise(snapshots), 1)
        for n in sorted(old | new)
        if old.get(n) != new.get(n)
    ]
    store.read(INCIDENT_FEED).write.parquet(input_dir)
    assert (
        values(
            stream_incident_changes(spark, store, input_dir),
            "batch_date",
            *KEY_AND_DATES,
            "change"
        )
        == expected
    )
    assert values(store.read(INCIDENTS), *KEY_AND_DATES) == sorted(
        row[:4] for row in snapshots[-1].values()
    )
    assert len(list((tmp_path / "warehouse" / INCIDENTS.name).iterdir())) == 1


def test_backlog_is_written_once_and_matches_batch_by_batch_load(
    spark, store, history, tmp_path, monkeypatch
):
    def load_and_collect(target):
        row_counts = values(
            catch_up.load_landed_batches(spark, target), "batch_date", "table_rows"
        )
        statuses = [
            status | {"rewritten": None}
            for status in get_batch_statuses(target, INCIDENT_FEED).values()
        ]
        dead_letters = values(target.read(DEAD_LETTERS).drop("seq"))
        return (
            row_counts,
            statuses,
            dead_letters,
            values(target.read(INCIDENTS)),
            values(target.read(DELETED_INCIDENTS)),
        )

    bulk_result = load_and_collect(store)
    assert bulk_result[0] == [
        (jan(day), len(table))
        for day, table in enumerate(get_table_snapshots(history))
        if day
    ]
    assert len(list((tmp_path / "warehouse" / INCIDENTS.name).iterdir())) == 1
    monkeypatch.setattr(catch_up, "MAX_BATCHES", 1)
    assert bulk_result == load_and_collect(
        Warehouse(spark, store.inputs, tmp_path / "nightly")
    )


def test_backlog_loads_batches_preceding_a_failed_batch(spark, warehouse, monkeypatch):
    def fail_on_second_batch(target, feed_df, *args):
        changes = load_incidents(target, feed_df, *args)
        if jan(2) in values(feed_df, "batch_date"):
            raise OSError("power cut")
        return changes

    feed = [
        make_incident_record(n, n, 1, jan(n), jan(n), batch_date=jan(n))
        for n in (1, 2, 3)
    ]
    store = warehouse(employees=[employee(1)], incident_feed=feed)
    monkeypatch.setattr(catch_up, "load_incidents", fail_on_second_batch)
    with pytest.raises(OSError):
        catch_up.load_landed_batches(spark, store)
    outcomes = [
        status.get("outcome")
        for status in get_batch_statuses(store, INCIDENT_FEED).values()
    ]
    assert (outcomes, values(store.read(INCIDENTS), "id")) == (
        ["loaded", "failed", None],
        [1],
    )
