"""A fake catalogue API for tests. All shows, episodes and tokens are synthetic."""

import json

from shelfcast.sources.service import ApiResponse, build_error_response

BASE_URL = "https://catalog.example/v1"
GOOD_TOKEN = "made-up-token"
SHORT_LIVED_TOKEN = "made-up-token-that-expires"


def page_url(show_id, offset):
    return f"{BASE_URL}/shows/{show_id}/episodes?limit=50&offset={offset}"


def page(episode_ids, next_url=None):
    return json.dumps(
        {
            "items": [{"id": key, "name": f"Episode {key}"} for key in episode_ids],
            "next": next_url,
        }
    )


def make_search_response(*shows):
    return json.dumps(
        {"shows": {"items": list(shows), "next": f"{BASE_URL}/search?offset=50"}}
    )


def transport():
    """Return a fake transport for one search with two shows. The short-lived token only works for first pages."""
    first_pages = {
        f"{BASE_URL}/search?q=data+%26+caf%C3%A9&type=show&limit=50": make_search_response(
            {"id": "long"}, {"id": "loop"}
        ),
        page_url("long", 0): page("ab", page_url("long", 50)),
        page_url("loop", 0): page("x", page_url("loop", 0)),
    }
    later_pages = {
        page_url("long", 50): page("c", page_url("long", 100)),
        page_url("long", 100): page("d"),
    }
    pages_by_token = {
        GOOD_TOKEN: first_pages | later_pages,
        SHORT_LIVED_TOKEN: first_pages,
    }

    def get(url, token):
        return (
            ApiResponse(200, pages_by_token[token][url])
            if url in pages_by_token[token]
            else build_error_response(401, "expired")
        )

    return get
