import json
from datetime import date

import duckdb
import pytest

from crewledger import Warehouse, schemas
from crewledger.loads.areas import sync_areas
from crewledger.loads.replay import replay_dead_letters
from crewledger.plans.catch_up import load_landed_batches
from crewledger.plans.extraction import extract_feeds
from crewledger.schemas import (
    EMPLOYEE_FEED,
    EMPLOYEES,
    INCIDENT_FEED,
    INCIDENTS,
    PAYROLL_FEED,
    SETTLEMENTS,
)
from crewledger.sources import client, landing, pages
from crewledger.sources.client import Response, RetryPolicy, paginate_extract
from crewledger.sources.dead_letters import first_seq, latest_dead_letters
from crewledger.sources.fetch import FETCHED_PAGES, fetch_feeds_with_retry
from crewledger.table import Table
from tests.support import (
    FEBRUARY,
    JANUARY,
    LONG_AGO,
    TABLES,
    TODAY,
    body,
    make_incident_record,
    jan,
    letter,
    make_payslip,
    make_response,
    make_snapshot_record,
    values,
)

# Dummy token used only in tests.
TOKEN = "not-a-real-token"

RESPONSES = [
    make_response(1, "areas", [], http_status=503),
    make_response(2, "areas", [{"id": 99}], more=True),
    make_response(3, "areas", [{"id": 1}, "text", None, {"id": "2.0"}], more=True),
    make_response(4, "areas", [], body='{"data": [{"id": 5}'),
    make_response(5, "areas", [{"id": 3.5}], page=2),
    make_response(6, "areas", [{"id": 98}], page=3),
    make_response(7, "areas", [{"id": 97}], more=True, extract_id=2),
    make_response(8, "areas", [{"id": 96}], page=3, extract_id=2),
    make_response(9, "areas", [], extract_id=3),
    make_response(10, "areas", [], extract_id=4, http_status=None, body=None),
]


def test_scan_returns_records_only_from_complete_extracts(spark, warehouse):
    store = warehouse(api_pages=RESPONSES)
    records = values(
        pages.scan_linked_pages(spark, store),
        "record_no",
        "response_id",
        "record_id",
        "record",
    )
    assert [(*row[:3], json.loads(row[3])) for row in records] == [
        (1, 3, 1, {"id": 1}),
        (2, 3, None, "text"),
        (3, 3, None, None),
        (4, 3, 2, {"id": "2.0"}),
        (5, 5, None, {"id": 3.5}),
    ]
    assert values(store.read(pages.EXTRACTS).filter("not complete"), "extract_id") == [
        2,
        4,
    ]


def test_audit_reports_first_missing_page(spark, warehouse):
    audit_df = pages.audit_extract_completeness(spark, warehouse(api_pages=RESPONSES))
    assert values(audit_df.drop("feed", "batch_date", "load_period")) == [
        (1, 6, 2, 2, 5, 2, True, None),
        (2, 2, 0, 2, 2, 3, False, 2),
        (3, 1, 0, 1, 0, 1, True, None),
        (4, 1, 1, 0, 0, None, False, 1),
    ]


def test_json_body_with_trailing_content_counts_as_failed_response(spark, warehouse):
    malformed = (
        '{"data":[{"id":1}]},"pagination":{"next":"https://source.example/next"}'
    )
    audit_df = pages.audit_extract_completeness(
        spark, warehouse(api_pages=[make_response(1, "areas", [], body=malformed)])
    )
    assert values(audit_df, "failed_responses", "complete") == [(1, False)]


def test_records_and_string_columns_preserve_numeric_literals(spark, warehouse):
    raw_records = [
        '{"id":9007199254740993.0,"cost_center":1.10}',
        '{"id":1e17,"cost_center":12345678.50}',
    ]
    store = warehouse(
        api_pages=[
            make_response(1, "areas", [], body=f'{{"data":[{",".join(raw_records)}]}}')
        ]
    )
    ids = [9007199254740993, 10**17]
    assert values(pages.scan_linked_pages(spark, store), "record_id", "record") == list(
        zip(ids, raw_records)
    )
    assert values(sync_areas(spark, store), "id", "cost_center") == list(
        zip(ids, ["1.10", "12345678.50"])
    )


def test_dead_letters_get_unique_seq_in_arrival_order(spark, warehouse):
    def sync_and_get_dead_letters(*ids):
        store = warehouse(
            api_pages=[make_response(1, "areas", [{"id": area_id} for area_id in ids])]
        )
        sync_areas(spark, store)
        return [
            (seq, json.loads(payload)["id"])
            for seq, payload in values(
                latest_dead_letters(spark, store), "seq", "payload"
            )
        ]

    base_seq = first_seq("areas", TODAY)
    assert (
        sync_and_get_dead_letters(*"dcca")
        == sync_and_get_dead_letters(*"dcca")
        == list(enumerate("dcca", base_seq + 1))
    )
    assert sync_and_get_dead_letters(*"dccab") == list(enumerate("dccab", base_seq + 1))
    days = (TODAY, date(2024, 3, 2))
    entities = [table.entity for table in TABLES.values()]
    assert len(
        {first_seq(entity, day) for entity in entities for day in days}
    ) == 2 * len(entities)


def test_replay_does_not_rewrite_tables_when_all_records_fail(spark, warehouse):
    tables = (schemas.AREAS, schemas.VACATIONS, INCIDENTS)
    store = warehouse(
        dead_letters=[
            letter(n, table.entity, '{"id":5},"name":"x"')
            for n, table in enumerate(tables)
        ]
    )
    assert values(replay_dead_letters(spark, store), "outcome") == ["failed"] * 3
    assert sync_areas(spark, store).isEmpty()
    assert [store.parts(table) for table in tables] == [{}] * 3


def test_fetch_stores_pages_only_for_complete_extracts(spark, warehouse):
    store = warehouse(api_pages=RESPONSES)
    outcomes_df = fetch_feeds_with_retry(spark, store)
    assert values(outcomes_df.drop("feed", "batch_date", "load_period")) == [
        (1, "complete", 3, 2, 2),
        (2, "failed", 6, 1, 0),
        (3, "complete", 1, 1, 0),
        (4, "failed", 5, 0, 0),
    ]
    assert values(store.read(FETCHED_PAGES), "extract_id", "page") == [
        (1, 1),
        (1, 2),
        (3, 1),
    ]


def test_retries_use_exponential_backoff_with_no_sleep_after_last_attempt(monkeypatch):
    delays = []
    monkeypatch.setattr(client.time, "sleep", delays.append)
    attempts = list(
        paginate_extract(
            lambda _: Response(500),
            "areas",
            "https://source.example/",
            TOKEN,
            RetryPolicy(),
        )
    )
    assert (len(attempts), delays) == (5, [1.5, 1.5**2, 1.5**3, 1.5**4])


def test_pagination_does_not_send_token_to_other_hosts():
    next_links = iter(["/more", "https://elsewhere.example/", None])
    sent_requests = []

    def transport(request):
        sent_requests.append((request.url, request.token))
        return Response(
            200, json.dumps({"data": [], "pagination": {"next": next(next_links)}})
        )

    list(
        paginate_extract(
            transport, "areas", "https://source.example/", TOKEN, RetryPolicy()
        )
    )
    assert sent_requests[1:] == [
        ("https://source.example/more", TOKEN),
        ("https://elsewhere.example/", None),
    ]


def test_extract_feeds_writes_api_responses_to_raw_tables(spark, tmp_path):
    host = "https://source.example"
    bodies = {
        f"{host}/employees": body(
            [{"id": "1", "retired": False, "current_job": {"id": 7}}], more=True
        ),
        f"{host}/next": body(
            [{"id": 2, "jobs": [{"boss": {"id": "1"}, "base_wage": 5.5}]}]
        ),
        f"{host}/permissions?from=2024-02-23&to=2024-03-01": body([{"id": 11}]),
        f"{host}/licences?from=2024-02-23&to=2024-03-01": body([{"id": 12}]),
        f"{host}/payroll?date=01-02-2024&page_size=100&page=1": body(
            [{"employee_id": 1}] * 100
        ),
        f"{host}/payroll?date=01-02-2024&page_size=100&page=2": body(
            [{"employee_id": 2}]
        ),
    }
    store = Warehouse(spark, output=tmp_path)
    summary_df = extract_feeds(
        spark,
        store,
        {
            feed: f"{host}/{feed}"
            for feed in ("employees", "permissions", "licences", "payroll")
        },
        payroll_months=[JANUARY, FEBRUARY],
        policy=RetryPolicy(backoff=0),
        transport=lambda request: (
            Response(200, bodies[request.url])
            if request.url in bodies
            else Response(404)
        ),
    )
    assert values(summary_df.filter("failed"), "feed", "load_period") == [
        ("payroll", JANUARY)
    ]
    first_row, second_row = store.read(EMPLOYEE_FEED).orderBy("seq").collect()
    assert (first_row.id, first_row.retired, first_row.current_job.id) == (
        1,
        "false",
        7,
    )
    assert (second_row.jobs[0].boss.id, second_row.jobs[0].base_wage) == (1, "5.5")
    assert [row.id for row in store.read(INCIDENT_FEED).orderBy("seq").collect()] == [
        12,
        11,
    ]
    payroll_df = store.read(PAYROLL_FEED)
    assert values(payroll_df.groupBy("load_period", "fetch_error").count()) == [
        (JANUARY, "other_status on page 1", 1),
        (FEBRUARY, None, 101),
    ]
    assert values(payroll_df, "seq") == list(range(1, 103))


def test_landing_round_trips_rows_without_duplicates(spark, warehouse):
    duplicate_record = make_incident_record(1, 1, 1, None, None, status="")
    store = warehouse(
        employee_feed=[
            make_snapshot_record(
                1, 1, full_name=' "ñ"\n\t\u2028😀\\ ', jobs=[], current_job={}
            ),
            make_snapshot_record(2, 2, jobs=None),
            make_snapshot_record(3, 3, jobs=[None, {"role": {}}]),
        ],
        incident_feed=[duplicate_record, duplicate_record],
        payroll_feed=[make_payslip(1, amounts=["", None])],
    )
    for _ in range(2):
        assert values(
            landing.land_raw_batches(spark, store), "records", "nested_elements"
        ) == [(1, 0), (1, 2), (3, 2)]
    for feed in (EMPLOYEE_FEED, INCIDENT_FEED, PAYROLL_FEED):
        assert values(
            store.read(landing.get_landing_table(feed)), *feed.columns
        ) == values(store.read(feed).distinct())


def test_batch_stays_pending_until_load_succeeds(spark, warehouse):
    yesterday = date(2024, 2, 29)
    store = warehouse(
        employee_feed=[make_snapshot_record(1, 1)],
        incident_feed=[
            make_incident_record(1, 1, 1, jan(1), jan(9), batch_date=yesterday),
            make_incident_record(2, 2, 1, jan(2), jan(3)),
        ],
        payroll_feed=[make_payslip(1)],
    )
    landing.land_raw_batches(spark, store)
    with pytest.raises(ZeroDivisionError):
        landing.load_pending_batches(store, INCIDENT_FEED, lambda *_: 1 / 0)
    assert landing.list_pending_batches(store, INCIDENT_FEED) == [
        str(yesterday),
        str(TODAY),
    ]
    assert [load_landed_batches(spark, store).count() for _ in range(2)] == [4, 4]
    assert [
        values(store.read(table), "id") for table in (EMPLOYEES, INCIDENTS, SETTLEMENTS)
    ] == [[1], [2], [1]]


@pytest.mark.parametrize(("limit", "wanted"), [(1, [(1, 1, 1), (3, 1, 2)]), (-1, [])])
def test_latest_dead_letters_are_selected_per_entity(spark, warehouse, limit, wanted):
    old_dead_letters = [
        letter(1, "areas", {}, logged_at=LONG_AGO),
        letter(2, "vacations", {}, logged_at=LONG_AGO),
    ]
    store = warehouse(
        dead_letters=[
            *old_dead_letters,
            letter(4, "vacations", {}),
            letter(3, "vacations", {}),
        ]
    )
    assert (
        values(
            latest_dead_letters(spark, store, limit), "seq", "position", "batch_size"
        )
        == wanted
    )
