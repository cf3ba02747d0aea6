"""Pluggable HTTP transport, so sources and sinks can also use recorded responses or folders."""

import urllib.error
import urllib.request
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from http.client import HTTPException
from typing import Any

MIN_ERROR_STATUS = 400


@dataclass(frozen=True)
class Request:
    """An HTTP request. ``context`` holds the remaining columns of the source row."""

    method: str
    url: str
    timeout: float
    headers: Mapping[str, str] = field(default_factory=dict)
    body: bytes | None = None
    context: Mapping[str, Any] = field(default_factory=dict)


@dataclass(frozen=True)
class Response:
    """An HTTP response with any status code, including errors."""

    status: int
    body: bytes | None = b""


# A transport runs on executors, so it must be picklable. It raises ``OSError``, such as
# ``TimeoutError``, when no response is received.
Transport = Callable[[Request], Response]


def network_transport(request: Request) -> Response:
    """Send the request over the network."""
    if not request.url.lower().startswith(("http://", "https://")):
        raise ValueError(f"Not an HTTP address: {request.url}")
    prepared_request = urllib.request.Request(
        request.url, request.body, dict(request.headers), method=request.method
    )
    try:
        with urllib.request.urlopen(
            prepared_request, timeout=request.timeout
        ) as response:
            return Response(response.status, response.read())
    except urllib.error.HTTPError as error:
        return Response(error.code, error.read())
    except HTTPException as error:
        raise ConnectionError(f"Broken answer from {request.url}") from error
