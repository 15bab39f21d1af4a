"""Paginated API client that fetches a single extract from inside Spark tasks.

This module imports nothing else from the package, so it can be serialized with a task and run on
executors where the package is not installed.
"""

from __future__ import annotations

import hashlib
import itertools
import json
import re
import time
from collections.abc import Callable, Iterator, Mapping
from datetime import datetime, timezone
from email.utils import parsedate_to_datetime
from typing import NamedTuple
from urllib.parse import parse_qsl, urlencode

# Payroll feeds are paginated by page number and end at the first page that is not full. Other feeds
# provide a `next` link on each page.
PAGE_NUMBERED_FEEDS = ("payroll", "payroll_peru")
PAGE_SIZE = 100
TOKEN_HEADER = "auth_token"

_MIN_RANGE_PAGES = 4


class Request(NamedTuple):
    """A request for a single page."""

    page: int
    url: str
    token: str | None


class Response(NamedTuple):
    """An HTTP response. All fields are None after a timeout or connection error."""

    http_status: int | None = None
    body: str | None = None
    headers: Mapping[str, str] | None = None

    def header(self, name: str) -> str | None:
        """Return a header's value, or None if it is missing. `name` must be lowercase."""
        return next(
            (
                value
                for key, value in (self.headers or {}).items()
                if key.lower() == name
            ),
            None,
        )


Transport = Callable[[Request], Response]


class RetryPolicy(NamedTuple):
    """Retry settings: up to `tries` attempts per page, waiting `backoff ** n` seconds after failed attempt n.

    A longer delay requested through `Retry-After` is honoured, up to `max_rest` seconds. `pause` is
    the delay between pages, used to stay under the API's rate limit.
    """

    tries: int = 5
    backoff: float = 1.5
    pause: float = 0.0
    max_rest: float = 300.0

    def rest(self, attempt: int, response: Response) -> float:
        """Return the retry delay in seconds after a failed attempt."""
        return max(
            self.backoff**attempt, min(_parse_retry_after(response), self.max_rest)
        )


class Attempt(NamedTuple):
    """A single request attempt and its response.

    `off_course` flags a page after which pagination diverges from the planned page ranges.
    """

    page: int
    url: str
    http_status: int | None
    body: str | None
    fetched_at: datetime
    off_course: bool = False


class PageRange(NamedTuple):
    """An inclusive page range from `first` (at `url`) to `last`, or to the end of the extract if `last` is None.

    `seen` holds the fingerprints of earlier pages, used to detect pagination loops.
    """

    first: int
    url: str
    last: int | None = None
    seen: tuple[str, ...] = ()


def set_query_params(url: str, **params: object) -> str:
    """Return the URL with the given query parameters added or replaced."""
    base_url, query = _split_url(url)
    query = urlencode(query | params)
    return f"{base_url}?{query}" if query else base_url


def get_origin(url: str) -> str:
    """Return the URL's scheme, host and port."""
    return re.match(r"(?:[^/?#]*//)?[^/?#]*", url).group()


def mark(text: str) -> str:
    """Return a short hash of `text` that is stable across processes."""
    return hashlib.blake2b(text.encode(errors="replace"), digest_size=10).hexdigest()


def parse_envelope(response: Response) -> dict | None:
    """Parse the JSON body, returning None unless the status is 200 and it is an object with a `data` list."""

    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    if response.http_status != 200 or response.body is None:
        return None
    try:
        envelope = json.loads(response.body, parse_constant=reject_constant)
    except ValueError:
        return None
    return (
        envelope
        if isinstance(envelope, dict) and isinstance(envelope.get("data"), list)
        else None
    )


def with_throttling(transport: Transport, policy: RetryPolicy) -> Transport:
    """Wrap the transport to sleep before every request except those for an extract's first page."""

    def send(request: Request) -> Response:
        if request.page > 1:
            time.sleep(policy.pause)
        return transport(request)

    return send


def plan_page_ranges(
    transport: Transport,
    feed: str,
    first_url: str,
    token: str | None,
    policy: RetryPolicy,
    max_ranges: int,
) -> tuple[list[Attempt], list[PageRange]]:
    """Fetch an extract's first page and split the remaining pages into ranges that can be fetched in parallel.

    Splitting requires `total_pages` and a next link that differs from `first_url` only in the page number.
    Otherwise a single range follows the links. The last range is open-ended because the feed may grow.
    """
    request = Request(1, first_url, token)
    attempts, envelope = _request_with_retry(transport, request, policy)
    next_url = envelope and _get_next_url(feed, request, envelope)
    if not next_url or next_url == first_url:
        return attempts, []
    seen = (mark(attempts[-1].body),)
    total_pages = str(_get_pagination(envelope).get("total_pages"))
    is_numbered = _split_url(set_query_params(next_url, page_size="")) == _split_url(
        set_query_params(first_url, page=2, page_size="")
    )
    n_pages = (
        int(total_pages) - 1
        if is_numbered and re.fullmatch("[0-9]{1,9}", total_pages)
        else 0
    )
    n_ranges = min(max_ranges, n_pages // _MIN_RANGE_PAGES)
    if n_ranges < 2:
        return attempts, [PageRange(2, next_url, seen=seen)]
    first_pages = [2 + n_pages * i // n_ranges for i in range(n_ranges)]
    last_pages = [*(first - 1 for first in first_pages[1:]), None]
    return attempts, [
        PageRange(first, set_query_params(next_url, page=first), last, seen)
        for first, last in zip(first_pages, last_pages)
    ]


def paginate_extract(
    transport: Transport,
    feed: str,
    first_url: str,
    token: str | None,
    policy: RetryPolicy,
    pages: PageRange | None = None,
) -> Iterator[Attempt]:
    """Fetch `pages` (all by default), yielding each attempt until the last page or until a page exhausts its retries.

    Pagination also stops early if a link or a numbered page's body repeats. If a link within a range
    does not point to the next page number, the range's upper bound is dropped and links are followed to the end.
    """
    pages = pages or PageRange(1, first_url)
    url = pages.url
    last_page = pages.last
    seen = {mark(first_url), mark(pages.url), *pages.seen}
    for page in itertools.count(pages.first):
        # Links come from the API response, so only send the token to the origin the caller specified.
        request = Request(
            page, url, token if get_origin(url) == get_origin(first_url) else None
        )
        (*failed_attempts, last_attempt), envelope = _request_with_retry(
            transport, request, policy
        )
        url = envelope and _get_next_url(feed, request, envelope)
        if not url:
            yield from (*failed_attempts, last_attempt)
            return
        fingerprint = mark(last_attempt.body if feed in PAGE_NUMBERED_FEEDS else url)
        is_unexpected_link = last_page is not None and _split_url(url) != _split_url(
            set_query_params(pages.url, page=page + 1)
        )
        yield from (
            *failed_attempts,
            last_attempt._replace(off_course=is_unexpected_link or fingerprint in seen),
        )
        last_page = None if is_unexpected_link else last_page
        if fingerprint in seen or page == last_page:
            return
        seen.add(fingerprint)


def _request_with_retry(
    transport: Transport, request: Request, policy: RetryPolicy
) -> tuple[list[Attempt], dict | None]:
    attempts, envelope = [], None
    while envelope is None and len(attempts) < policy.tries:
        response = transport(request)
        now = datetime.now(timezone.utc).replace(tzinfo=None)
        attempts.append(
            Attempt(request.page, request.url, response.http_status, response.body, now)
        )
        envelope = parse_envelope(response)
        if envelope is None and len(attempts) < policy.tries:
            time.sleep(policy.rest(len(attempts), response))
    return attempts, envelope


def _parse_retry_after(response: Response) -> float:
    """Return the `Retry-After` delay in seconds. An HTTP date is compared with the server's clock when available."""
    retry_after = (response.header("retry-after") or "").strip()
    if re.fullmatch("[0-9]+", retry_after):
        return float(retry_after)
    try:
        now = (
            parsedate_to_datetime(date_header)
            if (date_header := response.header("date"))
            else datetime.now(timezone.utc)
        )
        return (parsedate_to_datetime(retry_after) - now).total_seconds()
    except (TypeError, ValueError):
        return 0.0


def _split_url(url: str) -> tuple[str, dict]:
    base_url, _, query = url.partition("?")
    return base_url, dict(parse_qsl(query, keep_blank_values=True))


def _get_pagination(envelope: dict) -> dict:
    pagination = envelope.get("pagination")
    return pagination if isinstance(pagination, dict) else {}


def _get_next_url(feed: str, request: Request, envelope: dict) -> str | None:
    if feed in PAGE_NUMBERED_FEEDS:
        return (
            set_query_params(request.url, page=request.page + 1)
            if len(envelope["data"]) >= PAGE_SIZE
            else None
        )
    link = _get_pagination(envelope).get("next")
    if link is None or link == "":
        return None
    return get_origin(request.url) + link if str(link).startswith("/") else str(link)
