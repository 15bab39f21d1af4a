"""End-to-end tests for fetching, landing and loading. The source API and its data are synthetic."""

import json
import random
from collections import Counter
from datetime import date

import pytest

from crewledger import Warehouse, schemas
from crewledger.loads import peru
from crewledger.loads.areas import sync_areas
from crewledger.loads.keyed_load import get_source_columns
from crewledger.loads.vacations import sync_vacations
from crewledger.plans import catch_up, ingestion, nightly
from crewledger.plans.extraction import extract_feeds
from crewledger.sources import landing, pages
from crewledger.sources.client import Response, RetryPolicy, paginate_extract
from crewledger.sources.drift import feed_schema_drift
from crewledger.sources.fetch import (
    FETCHED_PAGES,
    LiveSource,
    fetch_feeds_with_retry,
    summarize_page_attempts,
)
from crewledger.sources.request_log import FAILED_REQUESTS, failed_request_log
from tests.support import (
    FEBRUARY,
    JANUARY,
    TODAY,
    body,
    employee,
    make_incident_record,
    jan,
    make_payslip,
    make_response,
    values,
    work_done,
)

HOST = "https://source.example"
YESTERDAY = date(2024, 2, 29)
NO_BACKOFF = RetryPolicy(backoff=0)


def make_stub_transport(**records):
    """Return a transport that serves each given feed's records as one page and responds 401 for any other feed."""
    routes = {
        f"{HOST}/{feed}": Response(200, body(feed_records))
        for feed, feed_records in records.items()
    }
    return lambda request: routes.get(request.url.partition("?")[0], Response(401))


def make_feed_urls(*feeds):
    return {feed: f"{HOST}/{feed}" for feed in feeds}


def test_replay_of_recorded_responses_matches_sequential_pagination(spark, warehouse):
    rng, responses = random.Random(1), []
    for response_id in range(900):
        page, next_url = rng.randint(1, 4), rng.choice(
            [None, "", *[f"{HOST}/{response_id}"] * 4]
        )
        text = json.dumps(
            {"data": [{}] * rng.randrange(3), "pagination": {"next": next_url}}
        )
        text, status = rng.choice(
            [
                (text, 200),
                (text, 200),
                (text + ',"a":1', 200),
                (text, 503),
                (None, None),
                ("{}", 200),
            ]
        )
        responses.append(
            make_response(
                response_id,
                "areas",
                [],
                page,
                extract_id=rng.randrange(45),
                body=text,
                http_status=status,
            )
        )

    expected, accepted_bodies = [], []
    for extract_id in sorted({row["extract_id"] for row in responses}):
        extract_rows = [row for row in responses if row["extract_id"] == extract_id]
        queues = {
            page: iter(
                [
                    Response(r["http_status"], r["body"])
                    for r in extract_rows
                    if r["page"] == page
                ]
            )
            for page in range(6)
        }
        attempts = list(
            paginate_extract(
                lambda request: next(queues[request.page], Response()),
                "areas",
                HOST,
                None,
                NO_BACKOFF,
            )
        )
        valid_bodies = [
            attempt.body
            for attempt in attempts
            if attempt.http_status == 200 and attempt.body.endswith("}}")
        ]
        is_complete = (
            bool(valid_bodies)
            and not json.loads(valid_bodies[-1])["pagination"]["next"]
        )
        record_count = (
            sum(len(json.loads(text)["data"]) for text in valid_bodies) * is_complete
        )
        expected.append(
            (
                extract_id,
                "complete" if is_complete else "failed",
                len(attempts),
                len(valid_bodies),
                record_count,
            )
        )
        accepted_bodies += valid_bodies * is_complete

    store = warehouse(api_pages=responses)
    for _ in range(2):
        assert (
            values(
                fetch_feeds_with_retry(spark, store).drop(
                    "feed", "batch_date", "load_period"
                )
            )
            == expected
        )
        assert values(store.read(FETCHED_PAGES), "body") == sorted(accepted_bodies)
    assert {row[1] for row in expected} == {"complete", "failed"}
    plan = (
        summarize_page_attempts(
            pages.summarize_responses(store.read(schemas.API_PAGES)), 5
        )
        ._jdf.queryExecution()
        .toString()
    )
    assert "Python" not in plan and "MapInArrow" not in plan


def test_live_fetch_fails_on_pagination_loops_and_logs_failure_causes(spark, tmp_path):
    routes = {
        "areas": Response(200, body([{}], more=True)),
        "payroll_peru": Response(200, body([{}] * 100)),
    }
    routes["next"] = routes["areas"]
    api = LiveSource(
        make_feed_urls("areas", "payroll_peru", "vacations"),
        policy=NO_BACKOFF,
        transport=lambda request: routes.get(
            request.url.partition("?")[0].rpartition("/")[2], Response(403)
        ),
    )
    store = Warehouse(spark, output=tmp_path)
    assert values(
        api.fetch_all(store, TODAY).outcomes, "feed", "outcome", "requests", "error"
    ) == [
        ("areas", "failed", 2, "looping_link on page 3"),
        ("payroll_peru", "failed", 2, "looping_link on page 3"),
        ("vacations", "failed", 5, "denied on page 1"),
    ]
    assert values(store.read(FAILED_REQUESTS), "attempt", "cause") == [
        (n, "denied") for n in range(1, 6)
    ]


def test_failed_requests_are_classified_and_logged_once(spark, warehouse):
    cases = [
        (None, None),
        (403, body([])),
        (429, None),
        (599, None),
        (204, body([])),
        (200, body([])),
        (200, " "),
    ]
    cases += [
        (200, None),
        (200, '{"data":[]},"a":1'),
        (200, "1,2"),
        (200, "[]"),
        (200, "null"),
        (200, '{"data":{}}'),
    ]
    responses = [
        make_response(n, "areas", [], http_status=status, body=text)
        for n, (status, text) in enumerate(cases)
    ]
    store = warehouse(api_pages=responses)
    causes = [
        "timeout",
        "denied",
        "throttled",
        "server_error",
        "other_status",
        None,
        *["malformed_body"] * 4,
    ]
    expected = [
        (n, cause, n < 6)
        for n, cause in enumerate([*causes, *["no_data"] * 3], 1)
        if cause
    ]
    for _ in range(2):
        assert (
            values(failed_request_log(spark, store), "attempt", "cause", "recovered")
            == expected
        )
    assert store.read(FAILED_REQUESTS).count() == len(expected)


def test_schema_drift_reports_added_and_removed_fields(spark, warehouse):
    first_body = '{"data": [{"id": 1, "tags": [{"a": "{"}, {"a": "1"}, [null]]}, {"id": "x", "id": -2.5e3}, "{}", [1]]}'
    responses = [
        make_response(1, "areas", [], body=first_body, batch_date=jan(1)),
        make_response(2, "areas", [7], batch_date=jan(2)),
    ]
    responses += [
        make_response(3, "areas", [{"id": 3, 'q":1': False}] * 2, batch_date=jan(3))
    ]
    drift = values(
        feed_schema_drift(spark, warehouse(api_pages=responses)).drop("feed")
    )
    nested_fields = [
        ("tags", "array", 1),
        ("tags[]", "array", 1),
        ("tags[]", "object", 2),
    ]
    nested_fields += [("tags[].a", "string", 2), ("tags[][]", "null", 1)]
    assert drift == [
        (jan(1), "id", "number", 2, 2, "first"),
        *((jan(1), *field, 1, "first") for field in nested_fields),
        (jan(3), "id", "number", 2, 2, "same"),
        (jan(3), 'q":1', "boolean", 2, 2, "new"),
        *(
            (jan(3), path, json_type, 0, 0, "gone")
            for path, json_type, _ in nested_fields
        ),
    ]


def test_schema_drift_traverses_deeply_nested_record_in_one_pass(spark, warehouse):
    record = True
    for _ in range(40):
        record = {"a": [record]}
    with work_done(spark) as metrics:
        drift = values(
            feed_schema_drift(
                spark, warehouse(api_pages=[make_response(1, "areas", [record, {}])])
            ),
            "path",
        )
    assert (len(drift), drift[-1]) == (80, ".".join(["a[]"] * 40)) and metrics[
        "wrote"
    ] < 10


def test_incremental_ingestion_matches_standalone_syncs(spark, data_dir, tmp_path):
    store = Warehouse(spark, data_dir / "sf0.01", tmp_path)
    steps = values(ingestion.fetch_land_and_load(spark, store))
    landed = {"api_pages": store.read(FETCHED_PAGES)}
    for table, sync in (
        (schemas.AREAS, sync_areas),
        (schemas.VACATIONS, sync_vacations),
    ):
        initial_df = Warehouse(spark, store.inputs).read(table)
        expected = values(
            sync(spark, {**landed, table.name: initial_df}), *get_source_columns(table)
        )
        assert values(store.read(table), *get_source_columns(table)) == expected
        table_steps = [step for step in steps if step[0] == table.name]
        assert (
            table_steps[-1][-1]
            == len(expected)
            == initial_df.count() + sum(step[4] for step in table_steps)
        )
    assert (
        store.read(peru.EMPLOYEES_PERU).count()
        == peru.sync_peru_staff(spark, landed).count()
    )
    parts_before = store.parts(schemas.VACATIONS), store.parts(schemas.DEAD_LETTERS)
    assert values(ingestion.fetch_land_and_load(spark, store)) == steps
    assert (
        store.parts(schemas.VACATIONS),
        store.parts(schemas.DEAD_LETTERS),
    ) == parts_before


def test_rerun_retries_failed_fetch_and_does_not_refetch_failed_load(
    spark, tmp_path, monkeypatch
):
    def run_ingestion(transport):
        api = LiveSource(
            make_feed_urls("areas", "employees", "vacations", "recruitment"),
            policy=NO_BACKOFF,
            transport=transport,
        )
        return values(
            ingestion.fetch_land_and_load(spark, store, api).drop("batch_date")
        )

    store = Warehouse(spark, output=tmp_path)
    employees = [employee(1, account_number="A1", current_job={"area_id": 7})]
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(catch_up, "load_employees", lambda *_: 1 / 0)
        run_ingestion(
            make_stub_transport(
                areas=[{"id": 7}, {"id": 7}, {}], employees=employees, recruitment=[]
            )
        )
    errors = {
        "employees": "ZeroDivisionError: division by zero",
        "vacations": "denied on page 1",
    }
    assert store.note("nights") == {str(TODAY): {"outcome": "failed", "errors": errors}}

    assert run_ingestion(make_stub_transport(vacations=[{"id": 1}])) == [
        ("areas", "loaded", 3, 1, 0, 1),
        ("employees", "loaded", 1, 1, 0, 1),
        ("recruitment", "empty", 0, 0, 0, 0),
        ("vacations", "loaded", 1, 1, 0, 1),
    ]
    assert values(store.read(schemas.EMPLOYEES), "area_id") == [7]
    assert (
        store.note("nights")[str(TODAY)]["outcome"],
        store.read(schemas.DEAD_LETTERS).count(),
    ) == ("loaded", 1)


def test_extract_completed_on_rerun_is_loaded(spark, warehouse):
    def run_ingestion(*account_records):
        responses = [
            make_response(
                n, "areas", [record], extract_id=n, http_status=200 if record else 503
            )
            for n, record in enumerate(account_records)
        ]
        store = warehouse(api_pages=responses)
        (step,) = values(
            ingestion.fetch_land_and_load(spark, store).drop("feed", "batch_date")
        )
        return step, values(store.read(schemas.AREAS), "id", "name")

    assert run_ingestion({"id": 1, "name": "a"}, None) == (
        ("failed", 1, 1, 0, 1),
        [(1, "a")],
    )
    assert run_ingestion({"id": 1, "name": "b"}, None) == (
        ("failed", 1, 1, 0, 1),
        [(1, "b")],
    )
    assert run_ingestion(None, {"id": 2}) == (
        ("loaded", 2, 2, 0, 2),
        [(1, "b"), (2, None)],
    )


def test_partial_snapshot_does_not_deactivate_missing_employees(spark, warehouse):
    employees = [employee(n, account_number=f"A{n}") for n in range(1, 6)]
    responses = [
        make_response(1, "employees", employees[:4]),
        make_response(2, "employees", [], extract_id=2, http_status=503),
    ]
    store = warehouse(employees=employees, api_pages=responses)
    assert values(
        ingestion.fetch_land_and_load(spark, store), "outcome", "updated"
    ) == [("failed", 4)]
    assert values(store.read(schemas.EMPLOYEES), "status") == ["activo"] * 5


def test_failed_extract_fails_nightly_step_until_refetched(spark, tmp_path):
    def run_nightly():
        return nightly.run_steps(store, nightly.build_nightly_steps(TODAY)[:5], TODAY)

    store = Warehouse(spark, output=tmp_path)
    extract_feeds(
        spark,
        store,
        make_feed_urls("areas", "employees"),
        policy=NO_BACKOFF,
        transport=make_stub_transport(areas=[{"id": 7}]),
    )
    assert (
        run_nightly()["employees"]["error"]
        == "fetching employees failed: denied on page 1"
    )

    for count in (1, 2):
        employees = [employee(n, account_number=f"A{n}") for n in range(1, count + 1)]
        extract_feeds(
            spark,
            store,
            make_feed_urls("employees"),
            transport=make_stub_transport(employees=employees),
        )
        if count == 1:
            extract_feeds(
                spark,
                store,
                make_feed_urls("recruitment"),
                transport=make_stub_transport(recruitment=[]),
            )
        assert [status["outcome"] for status in run_nightly().values()] == [
            "skipped"
        ] * 4 + ["done"]
        assert (
            store.read(schemas.EMPLOYEES).count()
            == store.read(schemas.EMPLOYEE_FEED).count()
            == count
        )
    assert values(store.read(FETCHED_PAGES), "feed") == [
        "areas",
        "employees",
        "recruitment",
    ]
    assert values(store.read(schemas.API_PAGES), "feed") == ["areas", "recruitment"]


def test_failed_batch_blocks_only_later_batches_of_same_feed(
    spark, warehouse, monkeypatch
):
    store = warehouse(
        employee_feed=[{"seq": 1, **employee(1, account_number="A1")}],
        incident_feed=[
            make_incident_record(1, 1, 1, jan(1), jan(9), batch_date=YESTERDAY),
            make_incident_record(2, 2, 1, jan(2), jan(3)),
        ],
        payroll_feed=[
            make_payslip(1, batch_date=YESTERDAY, amounts=["1", "2"]),
            make_payslip(2, fetch_error="timeout"),
        ],
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(catch_up, "load_incidents", lambda *_: 1 / 0)
        catch_up.load_landed_batches(spark, store)
    assert landing.get_batch_statuses(store, schemas.INCIDENT_FEED) == {
        str(YESTERDAY): {
            "outcome": "failed",
            "error": "ZeroDivisionError: division by zero",
        },
        str(TODAY): {},
    }
    assert landing.list_pending_batches(store, schemas.PAYROLL_FEED) == []
    for _ in range(2):
        assert values(catch_up.load_landed_batches(spark, store)) == [
            ("employee_feed", TODAY, 1, 1, None),
            ("incident_feed", YESTERDAY, 1, 1, None),
            ("incident_feed", TODAY, 1, 1, None),
            ("payroll_feed", YESTERDAY, 1, 1, 2),
            ("payroll_feed", TODAY, 1, 1, 2),
        ]
    assert values(store.read(schemas.INCIDENTS), "id") == [2]


@pytest.mark.parametrize("feed", ["payroll", "payroll_peru"])
def test_backfill_requests_each_month_in_range(spark, tmp_path, feed):
    payslips = [
        {"employee_id": 1, "income_gross": 2.5, "lines_settlement": [{}, {}]},
        {"lines_settlement": [{}]},
    ]
    routes = {
        "01-01-2024": Response(200, body(payslips)),
        "01-02-2024": Response(429),
        "01-03-2024": Response(200, body([])),
    }
    api = LiveSource(
        make_feed_urls(feed),
        policy=NO_BACKOFF,
        transport=lambda request: routes[request.url.split("date=")[1][:10]],
    )
    store = Warehouse(spark, output=tmp_path)
    for _ in range(2):
        assert values(
            ingestion.backfill_from_source(
                spark, store, api, first_month=JANUARY, feed=feed
            )
        ) == [
            (JANUARY, "loaded", 1, 1, 1, 3, 2.5),
            (FEBRUARY, "failed", 5, 0, 0, 0, 0),
            (TODAY, "empty", 1, 0, 0, 0, 0),
        ]
    assert store.note("backfill_from_source") == {
        **Counter(["loaded", "empty", "failed"]),
        "errors": {str(FEBRUARY): "throttled on page 1"},
    }
