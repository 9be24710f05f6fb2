"""Tests for URL rule matching against a brute-force scan, and for hash collisions in the digest index."""

import random

import numpy as np
import pyarrow as pa
import pytest

from shelfcast.llm.corpus import URL_RULES
from shelfcast.llm.digest_index import probe
from shelfcast.llm.url_filter import RULE_SCHEMA, index_rules, judge_urls
from shelfcast.session import create_small_df
from shelfcast.sources.folders import Folder
from tests.llm.corpora import collect_by_doc_id, create_text_df


def run_url_filter(spark, rules, urls, *columns, default="allow", **options):
    index = index_rules(create_small_df(spark, RULE_SCHEMA, rules), **options)
    return collect_by_doc_id(
        judge_urls(create_text_df(spark, urls), index, "text", default), *columns
    )


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    expected = {
        "https://A.Example.NET/en/x?q=/de/#f": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "https://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "https://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "https://example.net": ("example.net", "", None, "allow"),
        "https://example.net?x=/en/": ("example.net", "", None, "allow"),
        "https://example.net:80/": ("example.net:80", "/", None, "allow"),
        "x://É.example.com/de/\n://b.org/fr/": (
            "É.example.com",
            "/de/\n://b.org/fr/",
            "example.com/de/",
            "block",
        ),
        "://net/": ("net", "/", "net/", "block"),
        "example.net/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        f"x://{'a.' * 200_000}org/fr/": (
            f"{'a.' * 200_000}org",
            "/fr/",
            "org/fr/",
            "allow",
        ),
    }
    assert run_url_filter(
        spark, URL_RULES, expected, "host", "path", "rule", "verdict"
    ) == list(expected.values())


def test_partitioned_index_matches_brute_force_scan(spark):
    rng = random.Random(1)

    def random_host_and_path(max_segments):
        host = ".".join(rng.choices(["a", "bb", "é"], k=rng.randint(1, max_segments)))
        return host, "".join(
            f"/{name}"
            for name in rng.choices(["x", "xü", ""], k=rng.randrange(max_segments))
        )

    rules = {random_host_and_path(4): rng.choice(["allow", "block"]) for _ in range(80)}
    urls = [random_host_and_path(5) for _ in range(500)]

    def find_longest_match(host, path):
        matches = [
            (h, p)
            for h, p in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        rule = max(
            matches, key=lambda rule: (len("".join(rule)), len(rule[0])), default=None
        )
        return ("".join(rule), rules[rule]) if rule else (None, "block")

    rule_rows = [(verdict, *rule) for rule, verdict in rules.items()]
    url_strings = [f"http://{host}{path}" for host, path in urls]
    actual = run_url_filter(
        spark,
        rule_rows,
        url_strings,
        "rule",
        "verdict",
        default="block",
        part_bytes=2000,
    )
    assert actual == [find_longest_match(*url) for url in urls]


def test_index_is_written_by_executors_without_collecting_to_driver(spark, monkeypatch):
    rules_df = create_small_df(
        spark, RULE_SCHEMA, [("block", f"h{i}.example", "/") for i in range(0, 400, 2)]
    )
    with monkeypatch.context() as patch:
        for action in ("toLocalIterator", "collect", "toArrow", "toPandas"):
            patch.setattr(
                type(rules_df),
                action,
                lambda *_, **__: pytest.fail("a part was collected"),
            )
        patch.setattr(
            Folder,
            "write_new",
            lambda *_: pytest.fail("a part was written outside a task"),
        )
        indexed_rules = index_rules(rules_df, part_bytes=500)
    assert len(indexed_rules.index.files) > 8
    urls_df = create_text_df(spark, [f"http://h{i}.example/" for i in range(400)])
    assert (
        collect_by_doc_id(judge_urls(urls_df, indexed_rules, "text"), "verdict")
        == ["block", "allow"] * 200
    )


def test_handles_conflicting_malformed_and_empty_rules(spark):
    rules = [
        ("allow", "a.io", "/"),
        ("block", "A.io", "/"),
        ("block", "b.io", None),
        ("block", "c.io", "x"),
    ]
    invalid_rules = [
        (None, "d.io", "/"),
        ("maybe", "d.io", "/"),
        *(("block", host, "") for host in (None, "", "d.io/")),
    ]
    urls = ["x://a.io/", "x://b.io", "x://c.io/xy", "x://d.io/", None]
    assert run_url_filter(spark, rules * 2 + invalid_rules, urls, "verdict") == [
        "block",
        "block",
        "block",
        "allow",
        "allow",
    ]
    assert run_url_filter(spark, [], urls, "verdict") == ["allow"] * 5


def test_rejects_index_exceeding_executor_size_limit(spark):
    with pytest.raises(ValueError, match="every executor"):
        index_rules(create_small_df(spark, RULE_SCHEMA, URL_RULES), max_bytes=100)


def test_probe_resolves_hash_collisions_by_comparing_keys():
    index_batch = pa.record_batch(
        {"digest": [-3, 7, 7, 7, 9], "key": ["a", "b", "c", "d", "e"]}
    )
    positions, rows = probe(
        index_batch, pa.array(["d", "x", "b", "a", "e"]), np.array([7, 7, 7, -3, 10])
    )
    assert (positions.tolist(), rows.tolist()) == ([0, 2, 3], [3, 1, 0])
