"""Request transports: live HTTP, and a wrapper that replays pages cached by an earlier fetch attempt.

Like `client`, this module is shipped to the executors with the tasks.
"""

from __future__ import annotations

import base64
import re
import threading
import urllib.request
from http.client import HTTPConnection, HTTPException, HTTPSConnection
from urllib.parse import unquote, urljoin, urlsplit

from pyarrow import fs

from crewledger.sources.client import (
    TOKEN_HEADER,
    Response,
    Request,
    Transport,
    mark,
    get_origin,
    parse_envelope,
)

_REDIRECTS = (301, 302, 303, 307, 308)
_MAX_REDIRECTS = 5


class HttpTransport:
    """HTTP transport for a live source that reuses its connection across pages.

    It follows only HTTP(S) URLs, never local file URLs, and drops the token on cross-origin redirects.
    """

    def __init__(self, timeout: float = 30):
        self.timeout = timeout
        self._by_thread = threading.local()

    def __reduce__(self) -> tuple:
        return type(self), (self.timeout,)

    def __call__(self, request: Request) -> Response:
        url = request.url
        try:
            for _ in range(_MAX_REDIRECTS + 1):
                response = self._get(
                    url,
                    (
                        request.token
                        if get_origin(url) == get_origin(request.url)
                        else None
                    ),
                )
                if response.http_status not in _REDIRECTS or not response.header(
                    "location"
                ):
                    break
                url = urljoin(url, response.header("location"))
        except (OSError, ValueError, HTTPException):
            return Response()
        return response

    def _get(self, url: str, token: str | None) -> Response:
        connections = vars(self._by_thread)
        origin = get_origin(url)
        is_reused = origin in connections
        connection = connections.pop(origin) if is_reused else self._connect(url)
        target = (
            urlsplit(url)
            ._replace(scheme="", netloc="", path=urlsplit(url).path or "/", fragment="")
            .geturl()
        )
        try:
            connection.request(
                "GET", target, headers={TOKEN_HEADER: token} if token else {}
            )
            response = connection.getresponse()
            body = response.read().decode(errors="replace")
        except (OSError, HTTPException) as error:
            connection.close()
            # The server may close an idle connection at any time. That is not a page failure, so reconnect and retry.
            if is_reused and not isinstance(error, TimeoutError):
                return self._get(url, token)
            raise
        connections[origin] = connection
        return Response(
            response.status,
            body if response.status == 200 else None,
            dict(response.getheaders()),
        )

    def _connect(self, url: str) -> HTTPConnection:
        parsed_url = urlsplit(url)
        if parsed_url.scheme not in ("http", "https") or not parsed_url.hostname:
            raise ValueError(f"Not a web address: {url}")
        connection_cls = (
            HTTPSConnection if parsed_url.scheme == "https" else HTTPConnection
        )
        proxy = urllib.request.getproxies().get(parsed_url.scheme)
        if not proxy or urllib.request.proxy_bypass(parsed_url.hostname):
            return connection_cls(parsed_url.netloc, timeout=self.timeout)
        proxy = urlsplit(proxy if "//" in proxy else f"//{proxy}")
        credentials = base64.b64encode(
            unquote(f"{proxy.username}:{proxy.password or ''}").encode()
        ).decode()
        connection = connection_cls(proxy.hostname, proxy.port, timeout=self.timeout)
        headers = (
            {"Proxy-Authorization": f"Basic {credentials}"} if proxy.username else {}
        )
        connection.set_tunnel(parsed_url.netloc, headers=headers)
        return connection


def resolve_arrow_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark URI to an Arrow filesystem and path. Raises ValueError or OSError if Arrow does not support it."""
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def with_cursor(transport: Transport, folder: str) -> Transport:
    """Wrap a transport with a durable cursor: valid pages are cached in a shared `folder` and not refetched.

    A retried task therefore resumes at the first uncached page, on any executor. A partially
    written page fails validation and is fetched again.
    """
    filesystem, cache_dir = resolve_arrow_filesystem(folder)
    filesystem.create_dir(cache_dir)

    def read_cached_response(cache_path: str) -> Response:
        try:
            with filesystem.open_input_stream(cache_path) as stream:
                return Response(200, stream.read().decode(errors="replace"))
        except OSError:
            return Response()

    def send(request: Request) -> Response:
        cache_path = f"{cache_dir}/{request.page}-{mark(request.url)}.json.zst"
        if parse_envelope(response := read_cached_response(cache_path)):
            return response
        if parse_envelope(response := transport(request)):
            with filesystem.open_output_stream(cache_path) as stream:
                stream.write(response.body.encode(errors="replace"))
        return response

    return send
