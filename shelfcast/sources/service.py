"""Fetch search results and episode pages from the remote catalog service in parallel.

Responses are kept unchanged, including errors; the ``replies`` module parses them later.
"""

import json
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import partial
from http.client import HTTPException
from itertools import batched
from typing import NamedTuple
from urllib.parse import urljoin

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.schemas import to_ddl

NO_RESPONSE_STATUS = 599
RETRYABLE_STATUSES = (429, 500, 502, 503, 504, NO_RESPONSE_STATUS)
TIMEOUT_SECONDS = 30
MAX_BACKOFF_SECONDS = 60
RESPONSES_PER_BATCH = 256


class ApiResponse(NamedTuple):
    """An HTTP status, the response body, and the ``Retry-After`` delay in seconds, if present."""

    status: int
    body: str
    retry_after: int | None = None


def build_error_response(status: int, message: str) -> ApiResponse:
    """Build a response in the service's error format for a request that received no response."""
    return ApiResponse(
        status, json.dumps({"error": {"status": status, "message": message}})
    )


def http_get(url: str, token: str) -> ApiResponse:
    """Send a single GET request with a bearer token. The token is not forwarded on redirects."""
    request = urllib.request.Request(url, headers={"Accept": "application/json"})
    request.add_unredirected_header("Authorization", f"Bearer {token}")
    try:
        with urllib.request.urlopen(request, timeout=TIMEOUT_SECONDS) as response:
            return ApiResponse(
                response.status, response.read().decode(errors="replace")
            )
    except urllib.error.HTTPError as error:
        delay = error.headers.get("Retry-After", "")
        return ApiResponse(
            error.code,
            error.read().decode(errors="replace"),
            int(delay) if delay.isdecimal() else None,
        )
    except (OSError, HTTPException, UnicodeError) as error:
        return build_error_response(NO_RESPONSE_STATUS, str(error))


@dataclass(frozen=True)
class CatalogService:
    """Client for the catalog service. ``connections`` limits the number of concurrent requests."""

    base_url: str
    token: str = field(repr=False)
    page_size: int = 50
    connections: int = 8
    attempts: int = 4
    transport: Callable[[str, str], ApiResponse] = http_get

    def search_url(self, search_text_col: str) -> Column:
        """Build the URL of the first page of shows matching the text in ``search_text_col``."""
        query = f"&type=show&limit={self.page_size}"
        return F.concat(
            F.lit(f"{self.base_url}/search?q="),
            F.url_encode(search_text_col),
            F.lit(query),
        )

    def episodes_url(self, show_id_col: str) -> Column:
        """Build the URL of the first page of episodes for the show in ``show_id_col``."""
        query = f"/episodes?limit={self.page_size}&offset=0"
        return F.concat(
            F.lit(f"{self.base_url}/shows/"), F.url_encode(show_id_col), F.lit(query)
        )

    def fetch(self, requests: DataFrame, follow_links: bool) -> DataFrame:
        """Request each row's ``url`` and add ``fetched_at`` and ``body``.

        With ``follow_links``, emit one row per page until a response has no next link or a URL
        repeats. Pages must be fetched sequentially, but are streamed rather than accumulated in memory.
        Every action on the result sends the requests again.
        """
        schema = to_ddl(
            {**dict(requests.dtypes), "fetched_at": "timestamp_ntz", "body": "string"}
        )
        return requests.repartition(self.connections, "url").mapInPandas(
            partial(self._answer, follow_links), schema
        )

    def get(self, url: str) -> str:
        """Fetch the body at ``url``, retrying transient errors per ``Retry-After`` or with exponential backoff."""
        if not url.startswith(urljoin(self.base_url, "/")):
            return build_error_response(
                421, "the link leaves the service, so it was not sent the token"
            ).body
        response = self.transport(url, self.token)
        for retry in range(self.attempts - 1):
            if response.status not in RETRYABLE_STATUSES:
                break
            time.sleep(
                min(2**retry, MAX_BACKOFF_SECONDS)
                if response.retry_after is None
                else response.retry_after
            )
            response = self.transport(url, self.token)
        return response.body

    def _answer(
        self, follow_links: bool, batches: Iterable[pd.DataFrame]
    ) -> Iterator[pd.DataFrame]:
        requests = (
            request for batch in batches for request in batch.to_dict("records")
        )
        responses = (
            response
            for request in requests
            for response in self._chain(request, follow_links)
        )
        for response_batch in batched(responses, RESPONSES_PER_BATCH):
            yield pd.DataFrame(response_batch)

    def _chain(self, request: dict, follow_links: bool) -> Iterator[dict]:
        url, visited = request["url"], set()
        while url and url not in visited:
            visited.add(url)
            body = self.get(url)
            yield request | {
                "url": url,
                "fetched_at": datetime.now(UTC).replace(tzinfo=None),
                "body": body,
            }
            url = _parse_next_link(body) if follow_links else None


def _parse_next_link(body: str) -> str | None:
    try:
        link = json.loads(body)["next"]
    except (ValueError, LookupError, TypeError):
        return None
    return link if isinstance(link, str) else None
