"""Streaming tests. The query restarts for every input batch, so each test also covers checkpoint recovery."""

from dataclasses import replace
from datetime import date, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from crewledger.loads.replay import replay_dead_letters
from crewledger.loads.vacations import sync_vacations
from crewledger.schemas import (
    API_PAGES,
    DEAD_LETTERS,
    INCIDENT_FEED,
    INCIDENTS,
    PAYROLL_FEED,
)
from crewledger.sources import files
from crewledger.streaming import extracts, incidents
from crewledger.streaming.dead_letters import (
    DEAD_LETTER_BURSTS,
    DEAD_LETTER_BUCKETS,
    stream_dead_letter_bursts,
)
from tests.support import (
    FEBRUARY,
    JANUARY,
    TODAY,
    make_arrow_table,
    employee,
    incident,
    make_incident_record,
    jan,
    letter,
    make_payslip,
    make_response,
    values,
    work_done,
)


@pytest.fixture
def feeder(spark, tmp_path):
    """Return a factory for functions that write rows to the input directory as one Parquet file and run a stream."""
    input_dir = Path(tmp_path, "inbox")
    file_counter = count()
    input_dir.mkdir()

    def make_runner(stream_job, store, feed):
        def run_batch(*rows):
            if rows:
                pq.write_table(
                    make_arrow_table(feed, rows),
                    input_dir / f"{next(file_counter)}.parquet",
                )
            return stream_job(spark, store, input_dir)

        return run_batch

    return make_runner


def test_incident_sync_applies_late_corrections_and_ignores_duplicates(
    warehouse, feeder
):
    store = warehouse(
        employees=[employee(1)],
        incidents=[incident(1, 1, date(2001, 1, 1), date(2001, 1, 9))],
    )
    run_batch = feeder(incidents.stream_incident_sync, store, INCIDENT_FEED)
    first_batch = [
        make_incident_record(1, 2, 1, jan(1), jan(9)),
        make_incident_record(2, 3, 1, None, None, days_count="1e10"),
    ]
    assert values(run_batch(), "id") == [1]
    assert values(run_batch(*first_batch), "id") == [1, 2]
    corrections = [
        make_incident_record(3, 4, 1, jan(2), jan(3)),
        make_incident_record(4, 5, 1, date(2001, 1, 2), date(2001, 1, 2)),
    ]
    assert values(run_batch(*corrections), "id") == [4, 5]
    assert values(run_batch(*first_batch), "id") == [4, 5]
    assert values(store.read(DEAD_LETTERS), "clave") == ["3"]


@pytest.mark.parametrize(
    "published", [False, True], ids=["before publishing", "after publishing"]
)
def test_batch_is_processed_exactly_once_after_crash(
    warehouse, feeder, monkeypatch, published
):
    run_batch = feeder(
        incidents.stream_incident_trailing_week,
        warehouse(employees=[employee(1)]),
        INCIDENT_FEED,
    )
    original_create_text = files.create_text

    def failing_create_text(*args):
        if published:
            original_create_text(*args)
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(files, "create_text", failing_create_text)
        run_batch(make_incident_record(1, 1, 1, jan(10), None))
    counts_df = run_batch(
        make_incident_record(2, 1, 1, jan(10), None),
        make_incident_record(3, 2, 1, jan(10), None),
    )
    assert values(counts_df, "incidents", "people") == [(2, 1)] * 7


def test_changelog_records_only_net_changes_regardless_of_batching(
    warehouse, feeder, monkeypatch
):
    def make_record(seq, batch_day, incident_id, start_day, end_day, **overrides):
        return make_incident_record(
            seq,
            incident_id,
            1,
            jan(start_day),
            jan(end_day),
            batch_date=jan(batch_day),
            **overrides,
        )

    store = warehouse(
        employees=[employee(1)], incidents=[incident(1, 1, jan(1), jan(9))]
    )
    run_batch = feeder(incidents.stream_incident_changes, store, INCIDENT_FEED)
    first_batch = [
        make_record(1, 20, 2, 2, 3),
        make_record(2, 20, 3, 11, 11),
        make_record(3, 21, 2, 2, 3),
        make_record(4, 21, 4, 14, 18),
    ]
    run_batch(*first_batch)
    changelog_partitions = store.parts(incidents.INCIDENT_CHANGES)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(files, "create_text", lambda *_: 1 / 0)
        run_batch(
            *first_batch,
            make_record(5, 21, 5, 15, 16),
            make_record(6, 21, 3, 11, 11, status="approved"),
        )
    assert values(run_batch(), "batch_date", "id", "change", "end_date") == [
        (jan(20), 1, "deleted", jan(9)),
        (jan(20), 2, "inserted", jan(3)),
        (jan(20), 3, "inserted", jan(11)),
        (jan(21), 3, "updated", jan(11)),
        (jan(21), 5, "inserted", jan(16)),
    ]
    assert (
        store.parts(incidents.INCIDENT_CHANGES)[str(jan(20))]
        == changelog_partitions[str(jan(20))]
    )
    assert values(incidents.read_changelog(store, jan(21)), "id") == [3, 5]

    partitions_before = store.parts(INCIDENTS), store.parts(incidents.INCIDENT_CHANGES)
    run_batch(make_record(7, 22, 4, 14, 18), make_record(8, 22, 5, 15, 16))
    assert (
        store.parts(INCIDENTS),
        store.parts(incidents.INCIDENT_CHANGES),
    ) == partitions_before
    assert values(store.read(INCIDENTS), "id") == [2, 3, 5]


@pytest.mark.parametrize(
    "name", ["first_seen_incidents", "incident_decisions", "incident_trailing_week"]
)
def test_small_batch_does_not_reprocess_earlier_batches(
    spark, warehouse, feeder, monkeypatch, name
):
    def make_pending_record(n):
        return make_incident_record(
            n, n, 1, date(2000, 1, 1) + timedelta(n), None, status="pending"
        )

    monkeypatch.setattr(
        incidents,
        "INCIDENT_DECISIONS",
        replace(incidents.INCIDENT_DECISIONS, range_rows=200),
    )
    run_batch = feeder(
        getattr(incidents, f"stream_{name}"),
        warehouse(employees=[employee(1)]),
        INCIDENT_FEED,
    )
    initial_count = run_batch(*map(make_pending_record, range(1, 6001))).count()
    with work_done(spark) as metrics:
        result_df = run_batch(*map(make_pending_record, range(5990, 6011)))
    assert result_df.count() == initial_count + 10
    assert max(metrics.values()) < initial_count / 10


def test_decided_incident_is_not_emitted_again(warehouse, feeder):
    def make_status_record(seq, incident_id, status):
        return make_incident_record(seq, incident_id, 1, None, None, status=status)

    store = warehouse()
    run_batch = feeder(incidents.stream_incident_decisions, store, INCIDENT_FEED)
    run_batch(
        make_status_record(1, 1, "pending"),
        make_status_record(2, 1, "approved"),
        make_status_record(3, 2, "pending"),
        make_status_record(4, 3, "pending"),
    )
    decisions_df = run_batch(
        make_status_record(5, 1, "rejected"),
        make_status_record(6, 2, "pending"),
        make_status_record(7, 3, "rejected"),
        make_status_record(8, 4, "approved"),
    )
    assert values(decisions_df, "id", "decision") == [
        (1, "approved"),
        (2, None),
        (3, "rejected"),
    ]
    assert store.note("stream_incident_decisions")["passed_on"] == 1


def at(seconds):
    return datetime(2024, 2, 29) + timedelta(seconds=seconds)


def make_dead_letter(seconds, entity="areas"):
    return letter(
        int(seconds), entity, {}, logged_at=at(seconds), clave=str(seconds % 600)
    )


def test_late_dead_letter_merges_two_bursts(warehouse, feeder):
    run_batch = feeder(stream_dead_letter_bursts, warehouse(), DEAD_LETTERS)
    assert (
        run_batch(
            make_dead_letter(-900),
            make_dead_letter(0),
            make_dead_letter(600),
            make_dead_letter(900.5),
            make_dead_letter(300, "vacations"),
        ).count()
        == 5
    )
    assert values(run_batch(make_dead_letter(300))) == [
        ("areas", at(-900), at(-900), 1, 1),
        ("areas", at(0), at(600), 3, 2),
        ("areas", at(900.5), at(900.5), 1, 1),
        ("vacations", at(300), at(300), 1, 1),
    ]


def test_dead_letter_touches_only_date_partitions_of_affected_bursts(
    spark, warehouse, feeder
):
    store, seconds_per_day = warehouse(), 86_400
    run_batch = feeder(stream_dead_letter_bursts, store, DEAD_LETTERS)
    midnight_offsets = [*range(-250, -200), *range(200, 250)]
    assert (
        run_batch(
            *(
                make_dead_letter(day * seconds_per_day + offset)
                for day in range(30)
                for offset in midnight_offsets
            )
        ).count()
        == 60
    )
    partitions_before = store.parts(DEAD_LETTER_BUCKETS)
    with work_done(spark) as metrics:
        bursts_df = run_batch(make_dead_letter(20 * seconds_per_day))
    assert bursts_df.count() == 59 and metrics["read"] < 3000 / 5
    assert values(bursts_df.filter("letters > 50")) == [
        (
            "areas",
            at(20 * seconds_per_day - 250),
            at(20 * seconds_per_day + 249),
            101,
            101,
        )
    ]
    assert [
        name
        for name, path in store.parts(DEAD_LETTER_BUCKETS).items()
        if path != partitions_before[name]
    ] == ["2024-03-20"]


def test_burst_stream_resumes_from_unpartitioned_tables(warehouse, feeder):
    store = warehouse()
    run_batch = feeder(stream_dead_letter_bursts, store, DEAD_LETTERS)
    run_batch(make_dead_letter(-100), make_dead_letter(-90_000))
    for table in (DEAD_LETTER_BUCKETS, DEAD_LETTER_BURSTS):
        store.replace(replace(table, filed_by=None), store.read(table))
    assert values(run_batch(make_dead_letter(100)), "first_at", "letters") == [
        (at(-90_000), 1),
        (at(-100), 2),
    ]


def test_incident_is_emitted_when_first_seen(warehouse, feeder):
    store = warehouse(employees=[employee(1, area_id=7)])
    run_batch = feeder(incidents.stream_first_seen_incidents, store, INCIDENT_FEED)
    run_batch(
        *(
            make_incident_record(seq, 1, employee_id, None, None)
            for seq, employee_id in ((3, 2), (1, 0), (2, 1))
        )
    )
    emitted_df = run_batch(
        make_incident_record(4, 1, 2, None, None),
        make_incident_record(5, 2, 2, None, None),
    )
    assert values(emitted_df, "id", "seq", "area_id") == [(1, 2, 7), (2, 5, None)]


def test_only_first_decision_after_pending_is_recorded(warehouse, feeder):
    def make_status_record(seq, incident_id, status):
        return make_incident_record(
            seq, incident_id, 1, None, None, status=status, batch_date=jan(seq)
        )

    run_batch = feeder(incidents.stream_incident_decisions, warehouse(), INCIDENT_FEED)
    initial_df = run_batch(
        make_status_record(1, 1, "approved"),
        make_status_record(2, 1, " Pending"),
        make_status_record(3, 2, "pending"),
        make_status_record(4, 2, "approved"),
    )
    assert values(initial_df, "id", "decision") == [(1, None), (2, "approved")]
    decisions_df = run_batch(
        make_status_record(5, 1, "pending"),
        make_status_record(6, 1, "REJECTED"),
        make_status_record(7, 1, "approved"),
        make_status_record(8, 2, "rejected"),
    )
    assert values(decisions_df, "id", "decision", "days_waited") == [
        (1, "rejected", 4),
        (2, "approved", 1),
    ]


def test_sliding_window_counts_distinct_events_and_people(warehouse, feeder):
    run_batch = feeder(
        incidents.stream_incident_trailing_week,
        warehouse(employees=[employee(1)]),
        INCIDENT_FEED,
    )
    run_batch(
        make_incident_record(1, 1, 1, jan(10), None),
        make_incident_record(2, 2, 99, jan(10), None),
    )
    counts_df = run_batch(
        make_incident_record(3, 1, 1, jan(10), None),
        make_incident_record(4, 1, 1, jan(8), None),
    )
    expected = [
        (jan(day), None, jan(day + 6), 2 if 4 <= day <= 8 else 1, 1)
        for day in range(2, 11)
    ]
    assert values(counts_df) == expected


def test_late_failure_marker_restores_previous_extract(warehouse, feeder):
    yesterday, store = date(2024, 2, 29), warehouse()
    run_batch = feeder(extracts.stream_payroll_months, store, PAYROLL_FEED)
    months_df = run_batch(
        make_payslip(1, JANUARY),
        make_payslip(2, batch_date=yesterday, amounts=[]),
        make_payslip(3),
        make_payslip(4, TODAY),
    )
    assert values(months_df, "load_period", "batch_date", "lines")[1] == (
        FEBRUARY,
        TODAY,
        1,
    )
    january_partition = store.parts(extracts.FETCHED_PAYSLIPS)[str(JANUARY)]
    months_df = run_batch(
        make_payslip(5, fetch_error="timeout"),
        make_payslip(6, TODAY, fetch_error="timeout"),
    )
    assert values(months_df, "load_period", "batch_date", "lines") == [
        (JANUARY, TODAY, 1),
        (FEBRUARY, yesterday, 0),
    ]
    assert store.parts(extracts.FETCHED_PAYSLIPS)[str(JANUARY)] == january_partition


def test_vacation_pages_are_buffered_until_extract_completes_and_can_be_superseded(
    warehouse, feeder
):
    store = warehouse(vacations=[{"id": 1, "status": "stored"}])
    run_batch = feeder(extracts.stream_vacation_sync, store, API_PAGES)
    unchanged_df = run_batch(
        make_response(1, "vacations", [{"id": 1, "status": "fetched"}], more=True)
    )
    assert values(unchanged_df, "id", "status") == [(1, "stored")]
    merged_df = run_batch(
        make_response(2, "vacations", [{"id": 2}, {"id": None}], page=2)
    )
    assert values(merged_df, "id", "status") == [(1, "fetched"), (2, None)]
    refetched_df = run_batch(make_response(3, "vacations", [{"id": 3}], more=True))
    assert values(refetched_df, "id", "status") == [(1, "stored"), (2, None), (3, None)]
    assert store.read(DEAD_LETTERS).count() == 1


def test_retracted_vacation_reverts_to_record_from_earlier_batch_date(
    warehouse, feeder
):
    run_batch = feeder(extracts.stream_vacation_sync, warehouse(), API_PAGES)
    earlier_response = make_response(
        1, "vacations", [{"id": 1, "status": "earlier"}], batch_date=JANUARY
    )
    assert values(
        run_batch(
            earlier_response,
            make_response(2, "vacations", [{"id": 1, "status": "later"}]),
        ),
        "status",
    ) == ["later"]
    assert values(run_batch(make_response(3, "vacations", [])), "status") == ["earlier"]


def test_vacation_stream_preserves_rows_written_by_other_jobs(spark, warehouse, feeder):
    def make_streamed_records(*ids):
        return [{"id": vacation_id, "status": "streamed"} for vacation_id in ids]

    store = warehouse(
        dead_letters=[letter(1, "vacations", {"id": 77, "status": "replayed"})],
        api_pages=[
            make_response(
                1,
                "vacations",
                [{"id": 88, "status": "synced"}, {"id": 3, "status": "synced"}],
            )
        ],
    )
    run_batch = feeder(extracts.stream_vacation_sync, store, API_PAGES)
    run_batch(make_response(1, "vacations", make_streamed_records(1, 3)))
    replay_dead_letters(spark, store)
    sync_vacations(spark, store)
    other_job_rows = [(3, "synced"), (77, "replayed"), (88, "synced")]
    vacations_df = run_batch(
        make_response(2, "vacations", make_streamed_records(2), extract_id=2)
    )
    assert values(vacations_df, "id", "status") == [
        (1, "streamed"),
        (2, "streamed"),
        *other_job_rows,
    ]
    assert store.note("stream_vacation_sync") == {"merged_ids": 1}
    assert values(run_batch(make_response(3, "vacations", [])), "id", "status") == [
        (2, "streamed"),
        *other_job_rows,
    ]
