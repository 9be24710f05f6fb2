"""Tests for catalog fetching: pagination, retries, token protection and resuming interrupted crawls."""

import io
import urllib.error
import urllib.request

import pytest

from shelfcast.audits.crawls import crawl_resume_requests
from shelfcast.plans.catalog_fetch import CatalogFetcher, extract_show_ids
from shelfcast.plans.catalog_job import ReplyLanding
from shelfcast.session import create_small_df
from shelfcast.sources.service import (
    NO_RESPONSE_STATUS,
    CatalogService,
    ApiResponse,
    http_get,
)
from tests.support.service import (
    BASE_URL,
    GOOD_TOKEN,
    SHORT_LIVED_TOKEN,
    page_url,
    transport,
)
from tests.support.tables import assert_rows


def test_crawl_resumes_from_failed_page_after_token_expiry(spark, tmp_path):
    landing = ReplyLanding(spark, str(tmp_path))
    fetcher = CatalogFetcher(
        CatalogService(BASE_URL, SHORT_LIVED_TOKEN, transport=transport()), landing
    )
    fetcher.search(
        create_small_df(spark, {"search_text": "string"}, [("data & café",)] * 2)
    )
    assert landing.searches.receipts().count() == 1
    show_ids_df = extract_show_ids(landing.searches.read())
    fetcher.crawl(show_ids_df, crawl_id=1)
    assert_rows(
        crawl_resume_requests(landing.pages.read()).select("url", "last_status"),
        [(page_url("long", 50), 401)],
    )

    CatalogFetcher(
        CatalogService(BASE_URL, GOOD_TOKEN, transport=transport()), landing
    ).crawl(show_ids_df, crawl_id=1)
    expected_urls = [
        page_url("loop", 0),
        *(page_url("long", offset) for offset in (0, 50, 50, 100)),
    ]
    assert_rows(landing.pages.receipts().select("url"), zip(expected_urls))


@pytest.mark.parametrize(
    ("replies", "pauses"),
    [
        (
            [
                ApiResponse(429, "busy", retry_after=7),
                ApiResponse(503, "busy"),
                ApiResponse(200, "page"),
            ],
            [7, 2],
        ),
        (
            [ApiResponse(429, "busy", retry_after=9_999)] * 3
            + [ApiResponse(429, "still busy")],
            [9_999] * 3,
        ),
        ([ApiResponse(401, "expired")], []),
    ],
    ids=["recovers", "gives_up", "hopeless"],
)
def test_retries_only_transient_errors(monkeypatch, replies, pauses):
    sleep_calls, response_iter = [], iter(replies)
    monkeypatch.setattr("time.sleep", sleep_calls.append)
    service = CatalogService(
        BASE_URL, GOOD_TOKEN, transport=lambda url, token: next(response_iter)
    )
    assert (service.get(page_url("long", 0)), sleep_calls) == (replies[-1].body, pauses)


@pytest.mark.parametrize(
    "link",
    [
        "https://elsewhere.example/v1",
        "http://catalog.example/v1",
        "file:///x",
        "http://[",
    ],
)
def test_token_is_not_leaked_to_other_origins_or_repr(link):
    service = CatalogService(
        BASE_URL,
        GOOD_TOKEN,
        transport=lambda url, token: pytest.fail("a request was sent"),
    )
    assert '"status": 421' in service.get(link)
    assert GOOD_TOKEN not in repr(service)


@pytest.mark.parametrize(
    ("failure", "status", "retry_after"),
    [
        (
            urllib.error.HTTPError(
                BASE_URL, 429, "busy", {"Retry-After": "3"}, io.BytesIO(b"{}")
            ),
            429,
            3,
        ),
        (TimeoutError("no answer"), NO_RESPONSE_STATUS, None),
    ],
    ids=["refused", "timed_out"],
)
def test_failed_request_returns_error_response(
    monkeypatch, failure, status, retry_after
):
    def fake_urlopen(request, timeout):
        assert request.unredirected_hdrs == {"Authorization": f"Bearer {GOOD_TOKEN}"}
        raise failure

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    response = http_get(BASE_URL, GOOD_TOKEN)
    assert (response.status, response.retry_after) == (status, retry_after)
