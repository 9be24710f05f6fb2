"""Tests for the catalog jobs across multiple runs. All responses and files, including malformed ones, are synthetic."""

import json
from dataclasses import replace
from datetime import datetime
from itertools import product

import pytest

from shelfcast.audits.replies import episode_field_profile
from shelfcast.plans.catalog_job import CatalogJob, CatalogSettings
from shelfcast.plans.catalog_lists import FOUND_SHOW_SCHEMA
from shelfcast.plans.csv_staging import export_episodes, replace_from_csv
from shelfcast.plans.phrase_episodes import PhraseTable, CatalogRunReplayer
from shelfcast.schemas import (
    EPISODE_SCHEMA,
    EPISODE_LOADS_SCHEMA,
    INPUT_TABLE_SCHEMAS,
    SHOW,
)
from shelfcast.session import create_small_df, unique_name
from shelfcast.sources.landing import CSV_FILES, Landing
from shelfcast.sources.replies import (
    DUPLICATE_KEYS_SETTING,
    parse_pages,
    parse_searches,
)
from tests.support.service import page, make_search_response
from tests.support.tables import assert_rows, stop

MONDAY = datetime(2020, 1, 6)
TUESDAY = datetime(2020, 1, 7)
RATE_LIMIT_RESPONSE = '{"error": {"status": 429}}'


def episode_loads(spark, *episodes):
    """Build an episode loads DataFrame for a single show, with one row per (run_no, episode_id, name)."""
    rows = [
        (n, run_no, "show", MONDAY, episode_id, name, *[None] * 6)
        for n, (run_no, episode_id, name) in enumerate(episodes)
    ]
    return create_small_df(spark, EPISODE_LOADS_SCHEMA, rows)


def land(job, *page_specs):
    """Write a first page (offset 0) to the landing zone for each (page_id, crawl_id, show_id, body)."""
    pages = [(*ids, "?offset=0", MONDAY, body) for *ids, body in page_specs]
    job.landing.pages.put(
        create_small_df(job.spark, INPUT_TABLE_SCHEMAS["episode_pages"], pages)
    )


@pytest.fixture
def job(spark, tmp_path):
    folders = str(tmp_path / "landing"), str(tmp_path / "warehouse")
    return CatalogJob(
        spark, CatalogSettings(*folders, unique_name("podcasts"), phrase="Episode a")
    )


def test_failed_fetches_are_reported_without_overwriting_data(spark, job):
    def run_job(searches, pages):
        job.landing.searches.put(
            create_small_df(spark, INPUT_TABLE_SCHEMAS["search_replies"], searches)
        )
        job.landing.pages.put(
            create_small_df(spark, INPUT_TABLE_SCHEMAS["episode_pages"], pages)
        )
        job.run()
        return job.stacked().select("table_name", "source_key", "id")

    first_run_df = run_job(
        [(1, "data", MONDAY, make_search_response({"id": 5}, {"id": "one"}))],
        [
            (1, 1, "one", "?offset=0", MONDAY, page("ab")),
            (2, 1, "two", "?offset=0", MONDAY, page(["c", 5])),
        ],
    )
    unchanged_rows = [
        ("shows", "data", "one"),
        ("episodes", "one", "b"),
        ("episodes", "two", "c"),
    ]
    assert_rows(
        first_run_df,
        [*unchanged_rows, ("episodes", "one", "a"), ("phrase_episodes", None, "a")],
    )

    incomplete_crawl = [
        (4, 2, "two", "?offset=0", TUESDAY, page("d", "next")),
        (5, 2, "two", "next", TUESDAY, RATE_LIMIT_RESPONSE),
    ]
    second_run_df = run_job(
        [(2, "data", TUESDAY, RATE_LIMIT_RESPONSE)],
        [(3, 2, "one", "?offset=0", TUESDAY, page("b")), *incomplete_crawl],
    )
    assert_rows(second_run_df, [*unchanged_rows, ("phrase_episodes", None, "a")])

    read_table = job.namespace.read
    assert_rows(
        read_table("unusable_searches").select("reply_id", "status"), [(2, 429)]
    )
    assert_rows(read_table("unusable_pages").select("page_id", "status"), [(5, 429)])
    assert_rows(
        read_table("incomplete_crawls").select("show_id", "crawl_id", "missing_links"),
        [("two", 2, 1)],
    )
    assert_rows(read_table("bad_show_items"), [("data", 1, 1)])
    assert_rows(read_table("bad_episode_items"), [("two", 2, 2)])
    assert_rows(
        job.namespace.csv_table("shows_csv", FOUND_SHOW_SCHEMA).read(),
        [("data", 2, None, None, "one", None)],
    )


def test_superseded_searches_are_not_parsed_again(spark, job):
    searches = [
        (1, "data", MONDAY, RATE_LIMIT_RESPONSE),
        (2, "data", TUESDAY, make_search_response({"id": "one"})),
    ]
    job.landing.searches.put(
        create_small_df(spark, INPUT_TABLE_SCHEMAS["search_replies"], searches)
    )
    for unusable_count in (1, 0):
        assert_rows(job.load_shows().read().select("id"), [("one",)])
        assert job.namespace.read("unusable_searches").count() == unusable_count


def test_superseded_crawl_is_skipped_until_late_page_invalidates_newer_crawl(
    spark, job
):
    def load_pages(*pages):
        job.landing.pages.put(
            create_small_df(spark, INPUT_TABLE_SCHEMAS["episode_pages"], pages)
        )
        (episode,) = job.load_episodes().read().collect()
        return episode.id, job.namespace.read("unusable_pages").count()

    older_crawl = [
        (1, 1, "one", "?offset=0", MONDAY, RATE_LIMIT_RESPONSE),
        (2, 1, "one", "?offset=0", MONDAY, page("a")),
    ]
    assert load_pages(*older_crawl, (3, 2, "one", "?offset=0", TUESDAY, page("b"))) == (
        "b",
        1,
    )
    assert load_pages() == ("b", 0)
    assert load_pages((4, 2, "one", "stray", TUESDAY, page("c", "never lands"))) == (
        "a",
        1,
    )


def test_replay_logs_rejected_runs_and_does_not_repeat_merge_if_interrupted_before_logging(
    spark, namespace, monkeypatch
):
    loads_df = episode_loads(
        spark,
        (1, None, "hit"),
        (1, "a", "hit 1"),
        *[(2, "a", "hit 2")] * 2,
        (5, "a", "hit 5"),
    )
    failing_replayer = CatalogRunReplayer(namespace, "hit")
    monkeypatch.setattr(failing_replayer.log, "append", stop)
    with pytest.raises(InterruptedError):
        failing_replayer.run(loads_df)
    CatalogRunReplayer(namespace, "hit").run(loads_df)
    assert_rows(
        namespace.read("phrase_episodes").select("id", "name"),
        [(None, "hit"), ("a", "hit 5")],
    )
    statuses = [(1, "merged"), (2, "refused"), (5, "merged")]
    assert_rows(namespace.read("handled_runs").select("run_no", "status"), statuses)


def test_csv_load_is_idempotent(spark, namespace, tmp_path):
    staging = Landing(spark, str(tmp_path / "staging"), CSV_FILES)
    files = [
        (1, "shows.csv", MONDAY, "header\nn,d,i,14.0\n"),
        (2, "shows.csv", TUESDAY, "header\nn,d,i,many\n"),
    ]
    staging.put(create_small_df(spark, INPUT_TABLE_SCHEMAS["sales_csv_files"], files))
    for _ in range(2):
        table = replace_from_csv(namespace, "shows", SHOW, staging)
    assert_rows(table.read(), [("shows.csv", 1, "n", "d", "i", 14)])
    assert_rows(
        namespace.read("shows_refused_files"), [(2, 1, "misfit total_episodes")]
    )


def test_export_writes_header_escapes_quotes_and_overwrites_previous_export(
    spark, namespace
):
    export_episodes(namespace, episode_loads(spark, (1, "a", "old")))
    export = export_episodes(namespace, episode_loads(spark, (2, "b", ' say "hi", \\')))
    header = (
        "show_id,id,name,description,release_date,duration_ms,language,explicit,type"
    )
    assert_rows(
        spark.read.text(export.paths()).distinct(),
        [(header,), ('show,b," say ""hi"", \\",,,,,,',)],
    )


def test_export_round_trips_special_characters(spark, namespace):
    texts = [
        "".join(chars)
        for length in (1, 2, 3)
        for chars in product('a ,"\\\r\n\0#\ufeff', repeat=length)
    ]
    export = export_episodes(
        namespace, episode_loads(spark, *((1, "id", text) for text in texts))
    )
    assert_rows(export.read().select("name"), zip(texts))


def test_malformed_json_page_is_unusable(spark):
    bodies = [
        '{"items": []}, "more": 1',
        '{"items": []}, {"items": []}',
        '{"items": []}]} and more',
        '{"items": [], "next": "\\u", "total": 2}',
        '{"items": [], "next": "never closed\n, "total": 2}',
        '{"items": [1',
        '{"items":[{"id":"b"}]}],"x":[1',
        '{"items": []}, 0]',
        "{'items': []}",
        '{"items": [NaN]}',
        '{"items": "[]"}',
        "",
    ]
    pages_df = parse_pages(create_small_df(spark, {"body": "string"}, zip(bodies)))
    assert_rows(pages_df.select("usable", "total"), [(False, None)] * len(bodies))


def test_json_with_duplicate_keys_or_wrong_field_types_is_still_parsed(spark):
    spark.conf.unset(DUPLICATE_KEYS_SETTING)
    bodies = [
        '{"items":[{"id":"a","name":"n","x":1,"x":2}],"next":null,"total":9,"total":1}',
        '{"items":"none","shows":5,"error":{"status":429}}',
    ]
    responses_df = create_small_df(spark, {"body": "string"}, zip(bodies))
    assert_rows(
        parse_pages(responses_df).select("usable", "total", "status"),
        [(True, 1, None), (False, None, 429)],
    )
    assert_rows(
        parse_searches(responses_df).select("usable", "status"),
        [(False, None), (False, 429)],
    )


def test_rejected_phrase_merge_ids_are_reported_until_next_successful_merge(
    spark, namespace
):
    phrase_table = PhraseTable(namespace, "hit")
    for num_copies, expected_rejections in ((1, []), (2, [("a", 1, 2)]), (1, [])):
        phrase_table.merge(episode_loads(spark, *[(1, "a", "hit")] * num_copies))
        assert_rows(namespace.read("phrase_episodes_refused_ids"), expected_rejections)


def test_dropped_fields_are_always_reported_and_optionally_rejected(spark, job):
    full_episode = dict.fromkeys(EPISODE_SCHEMA) | {
        "id": "a",
        "name": "Episode a",
        "language": "pt",
    }
    partial_episode = {
        name: value
        for name, value in full_episode.items()
        if name not in ("language", "type")
    }
    land(
        job,
        (1, 1, "one", json.dumps({"items": [full_episode, {}]})),
        (2, 2, "one", json.dumps({"items": [partial_episode, 5]})),
    )
    for should_reject, language in ((False, None), (True, "pt")):
        CatalogJob(
            spark, replace(job.settings, refuse_vanished_fields=should_reject)
        ).refresh_episodes()
        assert_rows(
            job.namespace.read("episodes_vanished_fields"),
            [("one", 2, 2, "language,type", should_reject)],
        )
        assert_rows(
            job.namespace.read("phrase_episodes").select("language"), [(language,)]
        )


def test_incremental_load_reads_only_changed_shows_and_keeps_old_rows_if_interrupted(
    spark, job, monkeypatch
):
    land(job, (1, 1, "kept", page("a")), (2, 1, "changed", page("b")))
    job.load_episodes()
    read_page_ids = []
    original_read = job.landing.pages.read

    def spy_read(receipts_df):
        read_page_ids.extend(row.page_id for row in receipts_df.collect())
        return original_read(receipts_df)

    monkeypatch.setattr(job.landing.pages, "read", spy_read)
    land(job, (3, 2, "changed", page("cd")))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(job.episodes.table, "draft", stop)
        job.load_episodes()
    assert_rows(job.episodes.table.read().select("id"), zip("ab"))
    assert_rows(job.load_episodes().read().select("id"), zip("acd"))
    version = job.episodes.table.version()
    assert job.load_episodes().version() == version and set(read_page_ids) == {3}


def test_each_show_has_one_csv_file_in_sync_with_stored_episodes(spark, job, tmp_path):
    def load_and_read_csv_files():
        staging_job.load_episodes()
        return sorted(
            path.read_bytes().decode() for path in (tmp_path / "staging").rglob("*.csv")
        )

    episode = {
        "id": "a",
        "name": 'x, "y"\r\n',
        "release_date": "2019-03",
        "duration_ms": 5,
        "explicit": False,
    }
    land(
        job,
        (1, 1, "../one", json.dumps({"items": [episode, 5]})),
        (2, 1, "one", page("")),
    )
    job.load_episodes()
    staging_job = CatalogJob(
        spark, replace(job.settings, staging_folder=str(tmp_path / "staging"))
    )
    header = "id,name,description,release_date,duration_ms,language,explicit,type\n"
    assert load_and_read_csv_files() == [
        header,
        f'{header}a,"x, ""y""\r\n",,2019-03,5,,False,\n',
    ]
    land(job, (3, 2, "one", page("b")), (4, 1, "../one", page("c", "never lands")))
    assert load_and_read_csv_files() == ["", f"{header}b,Episode b,,,,,,\n"]
    assert_rows(staging_job.episodes.table.read().select("id"), zip("b"))


def test_fields_are_profiled_at_any_depth(spark):
    depth = 11
    body = '{"items": [' + '{"flat": 1, "in": ' * depth + "null" + "}" * depth + "]}"
    pages_df = create_small_df(
        spark,
        INPUT_TABLE_SCHEMAS["episode_pages"],
        [(1, 1, "show", "url", MONDAY, body)],
    )
    expected = [
        *(("in." * level + "flat", "number") for level in range(depth)),
        (".".join(["in"] * depth), "null"),
    ]
    assert_rows(
        episode_field_profile(pages_df).select("field_path", "json_type"), expected
    )
