"""Pure-Python reference implementations that compute the expected output of the catalogue jobs."""

import csv
import io
import json
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import pairwise
from types import SimpleNamespace

from shelfcast.schemas import EPISODE_SCHEMA, SHOW
from tests.support.awkward import PHRASE
from tests.support.plain_files import INVALID_VALUE, release_date
from tests.support.tables import table_rows


def typed(value, sql_type):
    if value is None or value == "":
        return None
    if type(value) is not {"bigint": int, "boolean": bool}.get(sql_type, str):
        return INVALID_VALUE
    if sql_type == "bigint" and not -(2**63) <= value < 2**63:
        return INVALID_VALUE
    return release_date(value) if sql_type == "date" else value


def get_nested_value(value, *path, sql_type=None):
    for key in path:
        value = value.get(key) if isinstance(value, dict) else None
    value = typed(value, sql_type) if sql_type else value
    return None if value is INVALID_VALUE else value


def get_valid_items(response, schema):
    """Return the response items that conform to the schema, keyed by 1-based position."""
    objects = {
        position: item
        for position, item in enumerate(response.items, 1)
        if isinstance(item, dict)
    }
    rows = {
        position: {
            name: typed(item.get(name), sql_type) for name, sql_type in schema.items()
        }
        for position, item in objects.items()
    }
    return {
        position: row
        for position, row in rows.items()
        if INVALID_VALUE not in row.values()
    }


def replies(data_dir, table, id_column, *results_path):
    """Yield parsed API responses in fetch order."""
    for row in sorted(
        table_rows(data_dir, table), key=lambda row: (row["fetched_at"], row[id_column])
    ):
        try:
            payload = json.loads(row["body"])
        except ValueError:
            payload = None
        is_valid = isinstance(get_nested_value(payload, *results_path, "items"), list)
        results = (
            get_nested_value(payload, *results_path) if is_valid else {"items": []}
        )
        yield SimpleNamespace(
            **row,
            usable=is_valid,
            items=results["items"],
            link=get_nested_value(results, "next", sql_type="string"),
            total=get_nested_value(results, "total", sql_type="bigint"),
            status=get_nested_value(payload, "error", "status", sql_type="bigint"),
        )


def searches(data_dir):
    return list(replies(data_dir, "search_replies", "reply_id", "shows"))


def pages(data_dir):
    return list(replies(data_dir, "episode_pages", "page_id"))


def crawls(data_dir):
    pages_by_crawl = defaultdict(list)
    for page in pages(data_dir):
        pages_by_crawl[page.show_id, page.crawl_id].append(page)
    return pages_by_crawl


def get_pagination_state(crawl):
    """Return (has first page, has last page, number of missing linked pages, is complete) for a crawl."""
    valid_pages = [page for page in crawl if page.usable]
    has_start = any(page.url.endswith("offset=0") for page in valid_pages)
    has_end = any(not page.link for page in valid_pages)
    missing_count = len(
        {page.link for page in valid_pages if page.link}
        - {page.url for page in valid_pages}
    )
    return (
        has_start,
        has_end,
        missing_count,
        has_start and has_end and not missing_count,
    )


def found_shows(data_dir):
    latest_by_query = {
        response.search_text: response
        for response in searches(data_dir)
        if response.usable
    }
    return [
        (query, rank, *show.values())
        for query, response in latest_by_query.items()
        for rank, show in get_valid_items(response, SHOW).items()
    ]


def get_latest_complete_crawls(data_dir, fetched_before=datetime.max):
    """Return the valid pages of each show's latest complete crawl."""
    filtered_crawls = (
        [page for page in crawl if page.fetched_at < fetched_before]
        for crawl in crawls(data_dir).values()
    )
    sorted_crawls = sorted(
        filter(None, filtered_crawls),
        key=lambda crawl: (crawl[-1].fetched_at, crawl[-1].crawl_id),
    )
    return {
        crawl[0].show_id: [page for page in crawl if page.usable]
        for crawl in sorted_crawls
        if get_pagination_state(crawl)[-1]
    }


def episode_csv_records(data_dir):
    def format_csv_record(values):
        buffer = io.StringIO()
        csv.writer(buffer).writerow(values)
        return buffer.getvalue().removesuffix("\r\n")

    for show_id, crawl in get_latest_complete_crawls(data_dir).items():
        rows = [
            (
                episode | {"release_date": page.items[position - 1].get("release_date")}
            ).values()
            for page in crawl
            for position, episode in get_valid_items(page, EPISODE_SCHEMA).items()
        ]
        yield from (
            (show_id, record_no, format_csv_record(values))
            for record_no, values in enumerate([EPISODE_SCHEMA, *rows])
        )


def changed_shows(data_dir):
    runs = get_latest_complete_crawls(
        data_dir, datetime(2020, 1, 6, 12)
    ), get_latest_complete_crawls(data_dir)
    for show_id in {page.show_id for page in pages(data_dir)}:
        old, new = sources = [run.get(show_id, []) for run in runs]
        action = (
            "waiting"
            if not new
            else "new" if not old else "kept" if old == new else "replaced"
        )
        counts = (
            sum(len(get_valid_items(page, EPISODE_SCHEMA)) for page in source)
            for source in sources
        )
        yield show_id, action, *(
            source[0].crawl_id if source else None for source in sources
        ), *counts


def guarded_lists(data_dir):
    snapshots = [
        ("shows", response.search_text, response.reply_id, [response])
        for response in searches(data_dir)
        if response.usable
    ]
    snapshots += [
        ("episodes", *key, crawl)
        for key, crawl in crawls(data_dir).items()
        if get_pagination_state(crawl)[-1]
    ]
    loaded_keys = set()
    for table, key, snapshot_id, responses in sorted(
        snapshots, key=lambda x: (x[3][-1].fetched_at, x[2]), reverse=True
    ):
        schema, items = SHOW if table == "shows" else EPISODE_SCHEMA, [
            item for response in responses for item in response.items
        ]
        missing_columns = [
            name
            for name in schema
            if not any(isinstance(item, dict) and name in item for item in items)
        ]
        status = (
            "refused"
            if missing_columns
            else "superseded" if (table, key) in loaded_keys else "loaded"
        )
        loaded_count = (
            sum(len(get_valid_items(response, schema)) for response in responses)
            if status == "loaded"
            else 0
        )
        loaded_keys |= set() if missing_columns else {(table, key)}
        yield table, key, snapshot_id, len(items), ",".join(
            missing_columns
        ) or None, status, loaded_count


def crawled_episodes(data_dir):
    return [
        (page.show_id, page.crawl_id, page.page_id, position, *episode.values())
        for crawl in get_latest_complete_crawls(data_dir).values()
        for page in crawl
        for position, episode in get_valid_items(page, EPISODE_SCHEMA).items()
    ]


def catalog_tables(data_dir):
    for query, _, name, description, show_id, total_episodes in found_shows(data_dir):
        yield "shows", query, show_id, name, description, None, None, None, None, None, total_episodes
    for show_id, _, _, _, *episode in crawled_episodes(data_dir):
        yield "episodes", show_id, *episode, None
        if PHRASE in (episode[1] or ""):
            yield "phrase_episodes", None, *episode, None


def page_chain_check(data_dir):
    for key, crawl in crawls(data_dir).items():
        urls = [page.url for page in crawl if page.usable]
        item_count = sum(len(page.items) for page in crawl)
        reported_total = max(
            (page.total for page in crawl if page.total is not None), default=None
        )
        duplicate_count = len(urls) - len(set(urls))
        yield *key, len(crawl), len(urls), duplicate_count, *get_pagination_state(
            crawl
        ), item_count, reported_total, item_count == reported_total


def crawl_resume_requests(data_dir):
    for key, crawl in crawls(data_dir).items():
        required_urls = {page.url for page in crawl} | {
            page.link for page in crawl if page.link
        }
        for url in required_urls - {page.url for page in crawl if page.usable}:
            attempts = [
                (page.fetched_at, page.status) for page in crawl if page.url == url
            ]
            yield *key, url, len(attempts), *(
                attempts[-1] if attempts else (None, None)
            )


def page_chain_walk(data_dir):
    for key, crawl in crawls(data_dir).items():
        latest_by_url = {page.url: page for page in crawl if page.usable}
        page = next(
            (
                page
                for page in reversed(crawl)
                if page.usable and page.url.endswith("offset=0")
            ),
            None,
        )
        visited, item_offset = set(), 0
        while page:
            visited.add(page.url)
            stop_conditions = {
                "end": not page.link,
                "broken": page.link not in latest_by_url,
                "loop": page.link in visited,
            }
            stop_reason = next(
                (name for name, applies in stop_conditions.items() if applies), None
            )
            yield *key, len(visited), page.page_id, len(
                page.items
            ), item_offset, stop_reason
            item_offset += len(page.items)
            page = None if stop_reason else latest_by_url[page.link]


def crawl_progress(data_dir):
    for key, crawl in crawls(data_dir).items():
        timestamps = (page.fetched_at for page in crawl)
        complete_timestamps = (
            ts
            for ts in timestamps
            if get_pagination_state([page for page in crawl if page.fetched_at <= ts])[
                -1
            ]
        )
        valid_urls = {page.url for page in crawl if page.usable}
        yield *key, next(complete_timestamps, None), len(valid_urls), sum(
            not page.usable for page in crawl
        )


def episode_field_profile(data_dir):
    json_types = {
        str: "string",
        int: "number",
        float: "number",
        bool: "boolean",
        list: "array",
        type(None): "null",
    }

    def iter_leaf_fields(value, path):
        if isinstance(value, dict):
            for key, child in value.items():
                yield from iter_leaf_fields(child, [*path, key])
        elif path:
            yield ".".join(path), json_types[type(value)]

    pages_by_field = defaultdict(list)
    for page in pages(data_dir):
        for leaf in (
            leaf for item in page.items for leaf in iter_leaf_fields(item, [])
        ):
            pages_by_field[leaf].append(page)
    for (path, json_type), occurrences in pages_by_field.items():
        yield path, json_type, len(occurrences), len(
            {page.show_id for page in occurrences}
        ), occurrences[0].fetched_at, path in EPISODE_SCHEMA


def episode_item_validation(data_dir):
    def validate_item(item):
        if not isinstance(item, dict):
            yield None, "not_object"
            return
        for name, sql_type in EPISODE_SCHEMA.items():
            value = typed(item.get(name), sql_type)
            if value is None:
                yield name, "empty" if name in item else "missing"
            elif value is INVALID_VALUE:
                yield name, "misfit"
            elif sql_type == "date" and len(item[name]) < 10:
                yield name, "coarse_date"

    for page in pages(data_dir):
        for position, item in enumerate(page.items, 1):
            yield from (
                (page.page_id, position, *issue) for issue in validate_item(item)
            )


def show_ranks(response):
    return {
        show["id"]: rank
        for rank, show in reversed(get_valid_items(response, SHOW).items())
        if show["id"]
    }


def search_truncation_audit(data_dir):
    for response in searches(data_dir):
        truncated_count = (
            None
            if response.total is None
            else max(response.total - len(response.items), 0)
        )
        metrics = (
            len(response.items),
            len(show_ranks(response)),
            response.total,
            truncated_count,
            bool(response.link),
        )
        yield response.reply_id, response.search_text, response.usable, *(
            metrics if response.usable else [None] * 5
        )


def search_rank_changes(data_dir):
    valid_responses = sorted(
        (response for response in searches(data_dir) if response.usable),
        key=lambda response: response.search_text,
    )
    for previous, current in pairwise(valid_responses):
        old_ranks = show_ranks(previous)
        new_ranks = show_ranks(current)
        for show_id in old_ranks | new_ranks:
            old = old_ranks.get(show_id)
            new = new_ranks.get(show_id)
            if previous.search_text == current.search_text and old != new:
                change_type = (
                    "entered"
                    if not old
                    else "left" if not new else "up" if new < old else "down"
                )
                yield current.reply_id, show_id, current.search_text, old, new, change_type


def show_episode_reconciliation(data_dir):
    shows_by_id = {}
    for response in searches(data_dir):
        shows = get_valid_items(response, SHOW)
        shows_by_id |= {
            show_id: shows[rank] for show_id, rank in show_ranks(response).items()
        }
    runs = defaultdict(lambda: defaultdict(set))
    for row in table_rows(data_dir, "episode_loads"):
        runs[row["show_id"]][row["run_no"]].add(row["id"])
    episode_counts = {
        show_id: len(ids_by_run[max(ids_by_run)] - {None})
        for show_id, ids_by_run in runs.items()
    }
    for show_id in shows_by_id | episode_counts:
        reported_total = get_nested_value(shows_by_id, show_id, "total_episodes")
        loaded_count = episode_counts.get(show_id)
        if show_id not in shows_by_id:
            status = "not_listed"
        elif loaded_count is None or reported_total is None:
            status = "not_loaded" if loaded_count is None else "no_total"
        else:
            status = (
                "short"
                if loaded_count < reported_total
                else "over" if loaded_count > reported_total else "equal"
            )
        yield show_id, get_nested_value(
            shows_by_id, show_id, "name"
        ), reported_total, loaded_count, status


def phrase_episodes_run_replay(data_dir):
    sources = defaultdict(list)
    for row in table_rows(data_dir, "episode_loads"):
        if PHRASE in (row["name"] or ""):
            sources[row["run_no"]].append(tuple(row[name] for name in EPISODE_SCHEMA))
    target = []
    for _, source in sorted(sources.items()):
        target_ids = {row[0] for row in target} - {None}
        if all(
            count == 1
            for key, count in Counter(row[0] for row in source).items()
            if key in target_ids
        ):
            updates = {row[0]: row for row in source if row[0] in target_ids}
            target = [updates.get(row[0], row) for row in target] + [
                row for row in source if row[0] not in target_ids
            ]
    return target


def fetch_outages(data_dir):
    outages, open_outages = [], {}
    for page in (page for page in pages(data_dir) if not page.usable):
        timestamps = open_outages.get(page.status)
        if (
            not timestamps
            or page.fetched_at.replace(second=0, microsecond=0) - timedelta(hours=1)
            > timestamps[-1]
        ):
            timestamps = open_outages[page.status] = []
            outages.append((page.status, timestamps))
        timestamps.append(page.fetched_at)
    return [
        (status, timestamps[0], timestamps[-1], len(timestamps))
        for status, timestamps in outages
    ]
