"""Spark data source for the live API, with one row per request and one partition per page range.

    register_feed_source(spark, token=token)
    spark.read.format("paged_feeds").load(endpoints='{"areas": "https://hr.example/areas"}', run_date="2024-03-01")

Partition planning requests each extract's first page to get the page count. The options are:

- `endpoints`: JSON with each feed's URL, or a list of URLs if it has several accounts.
- `run_date`, `incident_days` (`null` for all) and `payroll_months` (a JSON list): what to fetch. These
  are pushed down as query parameters, so the API returns only matching records.
- `connections`: the maximum number of page ranges per extract.
- `policy`: the fields of a `RetryPolicy`, as JSON.
- `cursors`: JSON with a directory per feed for checkpointing successful pages; see `with_cursor`.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import date, timedelta
from itertools import batched, chain
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from crewledger import clock
from crewledger.clock import INCIDENT_WINDOW_DAYS, VACATION_WINDOW_DAYS, previous_month
from crewledger.sources import client, transports
from crewledger.sources.client import (
    PAGE_NUMBERED_FEEDS,
    PAGE_SIZE,
    Attempt,
    PageRange,
    RetryPolicy,
    Transport,
    plan_page_ranges,
    with_throttling,
    paginate_extract,
    set_query_params,
)
from crewledger.sources.transports import HttpTransport, with_cursor

for _module in (client, clock, transports, sys.modules[__name__]):
    cloudpickle.register_pickle_by_value(_module)

INCIDENT_FEEDS = ("licences", "absences", "permissions")

_RESPONSE_SCHEMA = """
    extract_id bigint, feed string, batch_date date, load_period date, first_page int,
    page int, url string, http_status int, body string, fetched_at timestamp_ntz, off_course boolean"""

_MAX_BUFFERED_PAGES = 64


class Extract(NamedTuple):
    """A single paginated scan of a feed, with the URL of its first page."""

    extract_id: int
    feed: str
    batch_date: date
    load_period: date | None
    url: str


def plan_extracts(options: Mapping[str, str]) -> Iterator[Extract]:
    """Yield the extracts the options specify. IDs derive from account and month, so they are stable across fetches."""
    run_date = date.fromisoformat(options["run_date"])
    incident_days = json.loads(options.get("incident_days", str(INCIDENT_WINDOW_DAYS)))
    months = json.loads(options.get("payroll_months", "null"))
    months = (
        [previous_month(run_date)]
        if months is None
        else {date.fromisoformat(day).replace(day=1) for day in months}
    )
    for feed, urls in json.loads(options["endpoints"]).items():
        query = {}
        if feed in INCIDENT_FEEDS and incident_days is not None:
            query = {"from": run_date - timedelta(days=incident_days), "to": run_date}
        elif feed == "vacations":
            query = {
                "end_after": run_date - timedelta(days=VACATION_WINDOW_DAYS),
                "page_size": PAGE_SIZE,
            }
        elif feed.startswith("areas"):
            query = {"status": "both"}
        for account, url in enumerate([urls] if isinstance(urls, str) else urls, 1):
            if feed not in PAGE_NUMBERED_FEEDS:
                yield Extract(
                    account, feed, run_date, None, set_query_params(url, **query)
                )
                continue
            for month in sorted(months):
                first_url = set_query_params(
                    url, date=f"01-{month:%m-%Y}", page_size=PAGE_SIZE, page=1
                )
                yield Extract(
                    int(f"{account}{month:%Y%m}"), feed, run_date, month, first_url
                )


@dataclass
class _PageRangePartition(InputPartition):
    """A page range of an extract. In the first partition, `made` holds the attempts made during planning."""

    extract: Extract
    made: Sequence[Attempt]
    pages: PageRange | None


class _FeedReader(DataSourceReader):
    def __init__(
        self,
        options: Mapping[str, str],
        schema: StructType,
        transport: Transport,
        token: str | None,
    ):
        self.extracts = list(plan_extracts(options))
        self.connections = int(options.get("connections", 8))
        self.policy = RetryPolicy(**json.loads(options.get("policy", "{}")))
        self.cursors = json.loads(options.get("cursors", "{}"))
        self.schema = to_arrow_schema(schema)
        self.transport = transport
        self.token = token

    def _conversation(
        self, extract: Extract
    ) -> tuple[Transport, str, str, str | None, RetryPolicy]:
        transport = with_throttling(self.transport, self.policy)
        if extract.feed in self.cursors:
            transport = with_cursor(
                transport, f"{self.cursors[extract.feed]}/{extract.extract_id}"
            )
        return transport, extract.feed, extract.url, self.token, self.policy

    def _stretches(self, extract: Extract) -> list[_PageRangePartition]:
        planning_attempts, ranges = plan_page_ranges(
            *self._conversation(extract), self.connections
        )
        first, *others = ranges or [None]
        return [
            _PageRangePartition(extract, planning_attempts, first),
            *(_PageRangePartition(extract, (), pages) for pages in others),
        ]

    def partitions(self) -> list[_PageRangePartition]:
        with ThreadPoolExecutor(self.connections) as pool:
            return list(chain.from_iterable(pool.map(self._stretches, self.extracts)))

    def read(self, partition: _PageRangePartition | None) -> Iterator[pa.RecordBatch]:
        if partition is None:
            return
        extract = partition.extract
        pages = partition.pages
        attempts = chain(
            partition.made,
            paginate_extract(*self._conversation(extract), pages) if pages else (),
        )
        common_fields = {**extract._asdict(), "first_page": pages.first if pages else 1}
        for chunk in batched(attempts, _MAX_BUFFERED_PAGES):
            yield pa.RecordBatch.from_pylist(
                [common_fields | attempt._asdict() for attempt in chunk], self.schema
            )


def register_feed_source(
    spark: SparkSession,
    format_name: str = "paged_feeds",
    token: str | None = None,
    transport: Transport | None = None,
) -> None:
    """Register the data source as `format_name`. The token is not an option, which keeps it out of query plans."""

    class PagedFeedsDataSource(DataSource):
        @classmethod
        def name(cls) -> str:
            return format_name

        def schema(self) -> str:
            return _RESPONSE_SCHEMA

        def reader(self, schema: StructType) -> DataSourceReader:
            return _FeedReader(
                self.options, schema, transport or HttpTransport(), token
            )

    spark.dataSource.register(PagedFeedsDataSource)
