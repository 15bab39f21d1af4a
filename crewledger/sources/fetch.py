"""Fetch extracts from the paginated API, retrying transient errors and failing rather than truncating.

A source is either live or a replay of recorded responses. Both return responses in the `api_pages` schema,
and the same aggregations determine each extract's outcome. Only live requests run in Python.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    count_if,
    format_string,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    row_number,
    when,
    xxhash64,
)

from crewledger.clock import DEFAULT_RUN_DATE, INCIDENT_WINDOW_DAYS
from crewledger.functions.totals import total
from crewledger.operators.keyed import lookup, union_all
from crewledger.schemas import API_PAGES
from crewledger.session import materialize
from crewledger.sources import files
from crewledger.sources.client import RetryPolicy, Transport
from crewledger.sources.feed_source import register_feed_source
from crewledger.sources.pages import (
    EXTRACT_COLUMNS,
    check_extract_completeness,
    summarize_responses,
)
from crewledger.sources.request_log import log_failures
from crewledger.sources.transports import resolve_arrow_filesystem
from crewledger.sources.warehouse import Source, Warehouse, open_transaction
from crewledger.table import Field, Table, name_date_partition_expr

log = logging.getLogger(__name__)

COMPLETE, FAILED = "complete", "failed"

FETCHED_PAGES = Table(
    "fetched_pages",
    [*API_PAGES.fields, Field("records", "int")],
    filed_by=name_date_partition_expr("feed", "batch_date"),
)

_PAGINATION_LOOP_CAUSE = "looping_link"

# Each feed's URL, or one URL for each of its source accounts.
Endpoints = Mapping[str, str | Sequence[str]]

# A feed name and its batch date.
FeedBatchKey = tuple[str, date]


class FetchResult(NamedTuple):
    """The outcome of each extract, and the accepted pages of complete extracts with their `records` count.

    `outcomes` has the `outcome`, the counts of `requests`, accepted `pages` and `records`, and the
    `error` of a failed extract.
    """

    outcomes: DataFrame
    pages: DataFrame


def summarize_page_attempts(
    response_summary: DataFrame, max_attempts: int
) -> DataFrame:
    """Return each page's first success within `max_attempts` and the `requests` it took, or the last failure `cause`."""
    attempt = row_number().over(
        Window.partitionBy(*EXTRACT_COLUMNS, "page").orderBy("response_id")
    )
    attempts = response_summary.withColumn("attempt", attempt).filter(
        col("attempt") <= max_attempts
    )
    return attempts.groupBy(*EXTRACT_COLUMNS, "page").agg(
        *(
            min_by(name, "good_id").alias(name)
            for name in ("good_id", "records", "is_last")
        ),
        min_by("attempt", "good_id").alias("requests"),
        max_by("cause", "attempt").alias("cause"),
    )


def _build_fetch_result(
    responses: DataFrame,
    response_summary: DataFrame,
    max_attempts: int,
    no_response_defaults: tuple[str, int],
) -> FetchResult:
    """Compute each extract's outcome, ignoring everything after its last page or first page without a success.

    `no_response_defaults` is the failure cause and request count to report for a page with no response at all.
    """
    per_page = materialize(summarize_page_attempts(response_summary, max_attempts)).rows
    checked_pages = lookup(
        per_page,
        check_extract_completeness(per_page),
        EXTRACT_COLUMNS,
        "inner",
        nulls_match=True,
    )
    is_complete = col("complete")
    first_missing_page = col("first_missing_page")
    is_accepted = col("good_id").isNotNull() & col("page").between(
        1, coalesce(first_missing_page, "last_page")
    )
    cause = F.max(when(col("page") == first_missing_page, col("cause")))
    failed_page_requests = (
        when(is_complete, 0)
        .when(cause.isNull(), no_response_defaults[1])
        .otherwise(max_attempts)
    )
    error = format_string(
        "%s on page %s",
        coalesce(cause, lit(no_response_defaults[0])),
        first_missing_page,
    )
    outcomes = checked_pages.groupBy(
        *EXTRACT_COLUMNS, is_complete, first_missing_page
    ).agg(
        when(is_complete, COMPLETE).otherwise(FAILED).alias("outcome"),
        (total("requests", is_accepted) + failed_page_requests).alias("requests"),
        count_if(is_accepted).alias("pages"),
        total("records", is_accepted & is_complete).alias("records"),
        when(~is_complete, error).alias("error"),
    )
    accepted = checked_pages.filter(is_accepted & is_complete).selectExpr(
        "good_id as response_id", "records"
    )
    outcomes = materialize(outcomes.drop("complete", "first_missing_page")).rows
    return FetchResult(outcomes, responses.join(accepted, "response_id"))


@dataclass(frozen=True)
class ReplaySource:
    """Replays recorded responses to simulate a fetch without network access or delays.

    The n-th request for a page gets its n-th recorded response, and times out if there is none.
    """

    saved: DataFrame
    policy: RetryPolicy = RetryPolicy()

    def nights(self, run_date: date) -> list[FeedBatchKey]:
        """Return the batches to fetch: every recorded combination of feed and batch date."""
        return sorted(
            map(tuple, self.saved.select("feed", "batch_date").distinct().collect())
        )

    def fetch_all(self, store: Warehouse, run_date: date) -> FetchResult:
        """Fetch every recorded extract."""
        return self._replay(self.saved)

    def fetch_nights(
        self, store: Warehouse, batch_keys: Sequence[FeedBatchKey]
    ) -> FetchResult:
        """Fetch the extracts for the given feeds and batch dates."""
        feeds = list({feed for feed, _ in batch_keys})
        key_strings = [f"{feed}/{batch_date}" for feed, batch_date in batch_keys]
        feed_responses = self.saved.filter(col("feed").isin(feeds))
        return self._replay(
            feed_responses.filter(
                concat_ws("/", "feed", "batch_date").isin(key_strings)
            )
        )

    def fetch_months(
        self, store: Warehouse, feed: str, months: Sequence[date], run_date: date
    ) -> FetchResult:
        """Fetch the given months of a payroll feed, using the latest recorded batch for each."""
        responses = self.saved.filter(
            (col("feed") == feed) & col("load_period").isin(list(months))
        )
        latest_batches = responses.groupBy("load_period").agg(
            F.max("batch_date").alias("batch_date")
        )
        return self._replay(
            lookup(responses, latest_batches, ["load_period", "batch_date"], "semi")
        )

    def _replay(self, responses: DataFrame) -> FetchResult:
        return _build_fetch_result(
            responses,
            summarize_responses(responses),
            self.policy.tries,
            ("timeout", self.policy.tries),
        )


@dataclass(frozen=True)
class LiveSource:
    """The live API, read through `feed_source` with at most `connections` requests in flight.

    Payroll is fetched for `payroll_months`, by default the month before the run date, and incidents for
    the last `incident_days`, or all if that is None.

    Successful pages are checkpointed under `<output>/_cursors`. Task retries, restarts and same-day reruns
    of a failed extract all resume from there. Once a feed is complete, the next fetch starts from scratch.
    """

    endpoints: Endpoints
    token: str | None = field(default=None, repr=False)
    policy: RetryPolicy = RetryPolicy(pause=0.5)
    transport: Transport | None = None
    payroll_months: Sequence[date] | None = None
    incident_days: int | None = INCIDENT_WINDOW_DAYS
    connections: int = 8

    def nights(self, run_date: date) -> list[FeedBatchKey]:
        """Return the batches to fetch: one per feed for the run date."""
        return [(feed, run_date) for feed in self.endpoints]

    def fetch_all(self, store: Warehouse, run_date: date) -> FetchResult:
        """Fetch every feed."""
        return self.fetch_nights(store, self.nights(run_date))

    def fetch_nights(
        self, store: Warehouse, batch_keys: Sequence[FeedBatchKey]
    ) -> FetchResult:
        """Fetch the given batches and log failed attempts."""
        last_id = store.note("last_response_id", 0)
        responses_with_ids = self.requests(store, batch_keys).withColumn(
            "response_id", monotonically_increasing_id() + last_id + 1
        )
        responses, request_metrics = materialize(
            responses_with_ids,
            last_id=F.max("response_id"),
            off_course=count_if("off_course"),
        )
        store.set_note("last_response_id", request_metrics["last_id"] or last_id)
        responses = API_PAGES.shape(
            _drop_unreachable_ranges(responses)
            if request_metrics["off_course"]
            else responses
        )
        response_summary, summary_metrics = materialize(
            summarize_responses(responses), failures=count("cause")
        )
        if summary_metrics["failures"]:
            log_failures(store, response_summary)
        result = _build_fetch_result(
            responses, response_summary, self.policy.tries, (_PAGINATION_LOOP_CAUSE, 0)
        )

        # Don't resume after a pagination loop: the checkpointed pages would lead into it again.
        resumable_feeds = (
            result.outcomes.filter(~col("error").startswith(_PAGINATION_LOOP_CAUSE))
            .agg(collect_set("feed"))
            .first()[0]
        )
        for feed in {feed for feed, _ in batch_keys} - set(resumable_feeds):
            store.set_note(f"cursor/{feed}", store.note(f"cursor/{feed}", 0) + 1)
        return result

    def fetch_months(
        self, store: Warehouse, feed: str, months: Sequence[date], run_date: date
    ) -> FetchResult:
        """Fetch the given months of a payroll feed."""
        return replace(self, payroll_months=months).fetch_nights(
            store, [(feed, run_date)]
        )

    def requests(
        self, store: Warehouse, batch_keys: Sequence[FeedBatchKey]
    ) -> DataFrame:
        """Return one row per request. An action on the result calls the API for any pages not yet checkpointed."""
        format_name = f"paged_feeds_{uuid.uuid4().hex}"
        register_feed_source(store.spark, format_name, self.token, self.transport)

        def read_feeds(batch_date: date) -> DataFrame:
            feeds = [feed for feed, day in batch_keys if day == batch_date]
            options = {
                "endpoints": {feed: self.endpoints[feed] for feed in feeds},
                "incident_days": self.incident_days,
                "payroll_months": self.payroll_months
                and list(map(str, self.payroll_months)),
                "connections": self.connections,
                "policy": self.policy._asdict(),
                "cursors": _get_cursor_dirs(store, feeds, batch_date),
            }
            reader = store.spark.read.format(format_name).options(
                **{key: json.dumps(value) for key, value in options.items()}
            )
            return reader.load(run_date=str(batch_date))

        return union_all(
            map(read_feeds, sorted({batch_date for _, batch_date in batch_keys}))
        ).coalesce(self.connections)


def _get_cursor_dirs(
    store: Warehouse, feeds: Sequence[str], batch_date: date
) -> dict[str, str]:
    base_uri = files.uri(store.spark, f"{store.output}/_cursors/{batch_date}")
    try:
        resolve_arrow_filesystem(base_uri)
    except (OSError, ValueError, NotImplementedError) as error:
        log.warning(
            "Python cannot reach %s, so a task that is lost asks for its pages again: %s",
            base_uri,
            error,
        )
        return {}
    return {
        feed: f"{base_uri}/{feed}-{store.note(f'cursor/{feed}', 0)}" for feed in feeds
    }


def _drop_unreachable_ranges(responses: DataFrame) -> DataFrame:
    """Drop page ranges after the first whose pagination diverged from the plan, since the links don't lead to them."""
    first_divergence = (
        responses.filter("off_course")
        .groupBy(*EXTRACT_COLUMNS)
        .agg(F.min("first_page").alias("turned"))
    )
    return lookup(
        responses, first_divergence, EXTRACT_COLUMNS, nulls_match=True
    ).filter("turned is null or first_page <= turned")


# Where a job fetches from: a source, the URL of each feed, or None to replay the recorded `api_pages`.
Api = LiveSource | ReplaySource | Endpoints | None


def resolve_api(
    store: Warehouse, api: Api, token: str | None
) -> LiveSource | ReplaySource:
    """Resolve a job's `api` and `token` arguments to a live or replay source."""
    if api is None:
        return ReplaySource(store.read(API_PAGES))
    api = LiveSource(api) if isinstance(api, Mapping) else api
    return replace(api, token=token) if token and isinstance(api, LiveSource) else api


def land_pages(store: Warehouse, result: FetchResult) -> None:
    """Write the pages of complete extracts to `fetched_pages`, replacing any existing pages of those extracts."""
    complete_extracts = result.outcomes.filter(col("outcome") == COMPLETE).select(
        *EXTRACT_COLUMNS
    )
    landed_pages = store.read_parts(
        FETCHED_PAGES, complete_extracts.agg(collect_set(FETCHED_PAGES.part)).first()[0]
    )
    retained_pages = lookup(
        landed_pages, complete_extracts, EXTRACT_COLUMNS, "anti", nulls_match=True
    )
    store.replace_parts(FETCHED_PAGES, retained_pages.unionByName(result.pages))


def read_landed_pages(
    store: Warehouse, feeds: Sequence[str], *batch_dates: date
) -> DataFrame:
    """Read the landed pages for the given feeds and batch dates."""
    return store.read_parts(
        FETCHED_PAGES,
        [f"{feed}-{batch_date}" for feed in feeds for batch_date in batch_dates],
    )


def summarize_landed_pages(
    store: Warehouse, result: FetchResult, batch_keys: Sequence[FeedBatchKey]
) -> dict[FeedBatchKey, dict]:
    """Return the `records` count and a `digest` of all landed pages per feed and batch date, after a fetch.

    `error` is set if an extract failed in this fetch and was not landed by an earlier one.
    """
    landed_pages = store.read_parts(
        FETCHED_PAGES, [f"{feed}-{batch_date}" for feed, batch_date in batch_keys]
    )
    extracts = landed_pages.groupBy(*EXTRACT_COLUMNS).agg(
        total("records").alias("records"),
        bit_xor(xxhash64(*EXTRACT_COLUMNS, "page", "body")).alias("digest"),
    )
    missing = lookup(
        result.outcomes.select(*EXTRACT_COLUMNS, "error"),
        extracts,
        EXTRACT_COLUMNS,
        "anti",
        nulls_match=True,
    )
    aggregations = {
        "records": total("records"),
        "digest": bit_xor("digest"),
        "error": F.min("error"),
    }
    summary = (
        union_all([extracts, missing])
        .groupBy("feed", "batch_date")
        .agg(*aggregations.values())
    )
    return {
        (feed, batch_date): dict(zip(aggregations, values))
        for feed, batch_date, *values in summary.collect()
    }


def fetch_feeds_with_retry(
    spark: SparkSession,
    source: Source,
    api: Api = None,
    token: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Fetch every extract of `api` into `fetched_pages`. Incomplete extracts fail rather than being truncated.

    Returns each extract's outcome and its counts of requests, accepted pages and records.
    """
    with open_transaction(spark, source) as store:
        result = resolve_api(store, api, token).fetch_all(store, run_date)
        land_pages(store, result)
    return result.outcomes.drop("error")
