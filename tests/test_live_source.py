"""Tests for the live API source, using fake transports that need no network. The host and token are dummy values."""

import json
import os
import pickle
from collections import Counter
from http.client import RemoteDisconnected
from types import SimpleNamespace
from urllib.parse import parse_qsl, urlsplit

import pytest
from pyspark import TaskContext

from crewledger import Warehouse
from crewledger.sources import client, transports
from crewledger.sources.client import (
    Response,
    Request,
    RetryPolicy,
    paginate_extract,
    set_query_params,
)
from crewledger.sources.feed_source import register_feed_source
from crewledger.sources.fetch import FETCHED_PAGES, LiveSource, fetch_feeds_with_retry
from crewledger.sources.transports import HttpTransport, with_cursor
from tests.support import body, values

HOST = "https://source.example"
TOKEN = "not-a-real-token"
NO_BACKOFF = RetryPolicy(backoff=0)
PAGE_COUNT = 21


def make_paginated_transport(log_path, fault_path=None):
    """Return a fake transport that serves 21-page feeds and logs each request to `log_path`.

    The feed name selects the pagination behaviour. The file at `fault_path`, if it exists, injects
    a failure on page 13: "crash" fails the task and "refuse" returns HTTP 503.
    """

    def transport(request):
        parsed_url = urlsplit(request.url)
        feed = parsed_url.path[1:]
        query = dict(parse_qsl(parsed_url.query))
        page = int(query.get("page", query.get("after", 1)))
        task_context = TaskContext.get()
        with open(log_path, "a") as log_file:
            log_file.write(
                json.dumps(
                    [
                        feed,
                        page,
                        task_context and task_context.partitionId(),
                        request.url,
                    ]
                )
                + "\n"
            )
        if page == 13 and fault_path and os.path.exists(fault_path):
            with open(fault_path) as fault_file:
                if (fault_mode := fault_file.read()) == "crash":
                    raise OSError("executor lost")
                if fault_mode == "refuse":
                    return Response(503)
        if page > PAGE_COUNT:
            return Response(404)
        next_url = set_query_params(
            request.url, page=3 if feed == "looping" and page == 5 else page + 1
        )
        if feed == "opaque" or "after" in query or (feed == "straying" and page == 4):
            next_url = f"{HOST}/{feed}?after={page + 1}"
        total_pages = {"growing": 13, "shrinking": 40, "uncounted": None}.get(
            feed, PAGE_COUNT
        )
        pagination = {
            "next": next_url if page < PAGE_COUNT else None,
            "total_pages": total_pages,
        }
        return Response(
            200,
            json.dumps(
                {
                    "data": [{"id": page, "linked": "after" in query}],
                    "pagination": pagination,
                }
            ),
        )

    return transport


def read_request_log(log_path):
    return [json.loads(line) for line in log_path.read_text().splitlines()]


def test_parallel_page_range_fetch_matches_serial_pagination(spark, tmp_path):
    log_path = tmp_path / "log"
    store = Warehouse(spark, output=tmp_path / "with space")
    feeds = ["licences", "growing", "shrinking", "uncounted", "opaque", "straying"]
    endpoints = {feed: f"{HOST}/{feed}" for feed in [*feeds, "looping"]}
    outcomes_df = fetch_feeds_with_retry(
        spark,
        store,
        LiveSource(
            endpoints, None, NO_BACKOFF, make_paginated_transport(log_path), None, 7, 32
        ),
    )
    assert values(outcomes_df.filter("outcome = 'failed'"), "feed") == ["looping"]

    requests = read_request_log(log_path)
    fetched_pages = values(store.read(FETCHED_PAGES), "feed", "page", "body")
    for feed in feeds:
        first_url = next(
            url
            for logged_feed, page, _, url in requests
            if (logged_feed, page) == (feed, 1)
        )
        serial_responses = paginate_extract(
            make_paginated_transport(tmp_path / "other"),
            feed,
            first_url,
            None,
            NO_BACKOFF,
        )
        assert [row[1:] for row in fetched_pages if row[0] == feed] == [
            (response.page, response.body) for response in serial_responses
        ]
    for feed, n_tasks in {
        "licences": 5,
        "growing": 3,
        "uncounted": 1,
        "opaque": 1,
    }.items():
        assert sorted(
            page for logged_feed, page, *_ in requests if logged_feed == feed
        ) == list(range(1, PAGE_COUNT + 1))
        assert (
            len(
                {
                    partition_id
                    for logged_feed, page, partition_id, _ in requests
                    if logged_feed == feed and page > 1
                }
            )
            == n_tasks
        )
    assert all(
        "from=2024-02-23&to=2024-03-01" in url
        for feed, *_, url in requests
        if feed == "licences"
    )


def test_feeds_are_readable_as_spark_data_source(spark, tmp_path):
    register_feed_source(spark, transport=make_paginated_transport(tmp_path / "log"))
    endpoints = json.dumps({"vacations": [f"{HOST}/north", f"{HOST}/south"]})
    pages_df = spark.read.format("paged_feeds").load(
        endpoints=endpoints, run_date="2024-03-01", connections=2
    )
    rows = values(
        pages_df.filter("url like '%end_after=2023-12-01%'"), "extract_id", "first_page"
    )
    assert Counter(rows) == {
        (extract_id, first_page): count
        for extract_id in (1, 2)
        for first_page, count in ((2, 11), (12, 10))
    }


def test_fetch_resumes_from_failed_page_and_publishes_only_when_complete(
    spark, tmp_path
):
    log_path = tmp_path / "log"
    fault_path = tmp_path / "trouble"
    store = Warehouse(spark, output=tmp_path / "output")
    api = LiveSource(
        {"opaque": f"{HOST}/opaque"},
        policy=NO_BACKOFF,
        transport=make_paginated_transport(log_path, fault_path),
    )
    fault_path.write_text("crash")
    with pytest.raises(Exception, match="executor lost"):
        fetch_feeds_with_retry(spark, store, api)
    fault_path.write_text("refuse")
    assert values(fetch_feeds_with_retry(spark, store, api), "outcome", "pages") == [
        ("failed", 12)
    ]
    assert store.parts(FETCHED_PAGES) == {}
    fault_path.write_text("over")
    assert values(fetch_feeds_with_retry(spark, store, api), "outcome", "records") == [
        ("complete", PAGE_COUNT)
    ]
    assert [page for _, page, *_ in read_request_log(log_path)] == [
        *range(1, 14),
        *[13] * 5,
        *range(13, PAGE_COUNT + 1),
    ]


def test_truncated_checkpoint_page_is_refetched(tmp_path):
    def fetch_all_pages():
        transport = with_cursor(
            make_paginated_transport(tmp_path / "log"), (tmp_path / "cursor").as_uri()
        )
        return [
            response.body
            for response in paginate_extract(
                transport, "areas", f"{HOST}/areas", None, NO_BACKOFF
            )
        ]

    expected = fetch_all_pages()
    (checkpoint_path,) = (tmp_path / "cursor").glob("7-*")
    checkpoint_path.write_bytes(checkpoint_path.read_bytes()[:30])
    assert fetch_all_pages() == expected
    assert [page for _, page, *_ in read_request_log(tmp_path / "log")] == [
        *range(1, PAGE_COUNT + 1),
        7,
    ]


def test_retry_after_header_extends_backoff(monkeypatch):
    delays = []
    http_date_headers = {
        "Date": "Fri, 01 Mar 2024 02:00:00 GMT",
        "retry-after": "Fri, 01 Mar 2024 02:01:00 GMT",
    }
    retry_headers = iter(
        [
            {"Retry-After": "20"},
            http_date_headers,
            {"Retry-After": "1"},
            {"Retry-After": "soon"},
            {"Retry-After": "9999"},
        ]
    )
    monkeypatch.setattr(client.time, "sleep", delays.append)
    list(
        paginate_extract(
            lambda _: Response(429, None, next(retry_headers, None)),
            "areas",
            HOST,
            TOKEN,
            RetryPolicy(tries=6),
        )
    )
    assert delays == [20, 60, 1.5**3, 1.5**4, 300]


@pytest.fixture
def connections(monkeypatch):
    """Patch HTTPSConnection with a fake that records its host and requests. Return the list of opened connections."""
    opened_connections = []

    class FakeConnection:
        def __init__(self, host, timeout):
            self.host, self.asked = host, []
            opened_connections.append(self)

        def request(self, method, target, headers):
            self.asked.append((target, headers.get(client.TOKEN_HEADER)))

        def getresponse(self):
            target = self.asked[-1][0]
            if target == "/slow":
                raise TimeoutError
            if target == "/idle" and len(self.asked) > 1:
                raise RemoteDisconnected
            responses = {
                "/busy": (429, {"Retry-After": "3"}),
                "/moved": (302, {"Location": "//elsewhere.example"}),
            }
            status, headers = responses.get(target, (200, {}))
            text = body(["ñ"], more=target == "/first").replace("\\u00f1", "ñ")
            return SimpleNamespace(
                status=status, read=text.encode, getheaders=headers.items
            )

        def close(self):
            pass

    monkeypatch.setattr(transports, "HTTPSConnection", FakeConnection)
    monkeypatch.setattr(transports.urllib.request, "getproxies", dict)
    return opened_connections


def test_connection_is_reused_until_server_closes_it(connections):
    transport = HttpTransport()
    assert all(
        "ñ" in response.body
        for response in paginate_extract(
            transport, "areas", f"{HOST}/first", TOKEN, NO_BACKOFF
        )
    )
    assert [connection.asked for connection in connections] == [
        [("/first", TOKEN), ("/next", TOKEN)]
    ]
    assert (
        transport(Request(1, f"{HOST}/idle", TOKEN)).http_status,
        len(connections),
    ) == (200, 2)
    assert pickle.loads(pickle.dumps(transport)).timeout == transport.timeout


def test_http_failures_return_responses_and_cross_host_redirect_drops_token(
    connections,
):
    transport = HttpTransport()
    rate_limited, timed_out, redirected = (
        transport(Request(1, f"{HOST}/{path}", TOKEN))
        for path in ("busy", "slow", "moved")
    )
    assert (rate_limited, timed_out, redirected.http_status) == (
        Response(429, None, {"Retry-After": "3"}),
        Response(),
        200,
    )
    assert (connections[-1].host, connections[-1].asked) == (
        "elsewhere.example",
        [("/", None)],
    )
    assert {
        transport(Request(1, url, TOKEN))
        for url in ("file:///etc/hostname", "http://[")
    } == {Response()}
