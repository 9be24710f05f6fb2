"""Tests for source mixing: targets and quotas against iterative reference implementations, and document sampling."""

import random
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from shelfcast.llm.apportionment import cumulative_quotas
from shelfcast.llm.corpus import MIX
from shelfcast.llm.mixing import Mix, MixSettings
from tests.llm.corpora import create_df, collect_by_doc_id, split_into_words

SOURCE_TEXT_SCHEMA = "doc_id bigint, text string, source string"
SOURCES = ["B", "a", "hot", "tiny", "é", None]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    sources = rng.choices(SOURCES, [10, 20, 50, 1, 6, 8], k=1500)
    texts = [None, "", "w " * 3000, *("w\n" * rng.randrange(100) for _ in sources[3:])]
    return list(zip(range(len(texts)), texts, sources, strict=True))


@pytest.fixture(scope="module")
def mix(spark, rows):
    return Mix(create_df(spark, SOURCE_TEXT_SCHEMA, rows), MIX)


def reference_targets(rows):
    sizes = {
        source: sum(
            len(split_into_words(text))
            for _, text, row_source in rows
            if row_source == source
        )
        for source in SOURCES
    }
    weights, capped = dict(zip(SOURCES, [3, 1, 2] * 2, strict=True)), {}
    while True:
        tokens_per_weight = (1.5 * sum(sizes.values()) - sum(capped.values())) / sum(
            weights[s] for s in SOURCES if s not in capped
        )
        over_cap = {
            source: 2 * sizes[source]
            for source in SOURCES
            if tokens_per_weight * weights[source] > 2 * sizes[source]
        }
        if over_cap == capped:
            return {
                source: capped.get(source, tokens_per_weight * weights[source])
                for source in SOURCES
            }
        capped = over_cap


@pytest.mark.parametrize(
    "parts, blocks", [([1, 1, 1, 1], 10), ([900, 1, 0, 33, 33, 57], 1003), ([5, 3], 2)]
)
def test_quotas_match_sequential_block_allocation(spark, parts, blocks):
    shares = dict(
        zip(
            [*"abcde"[: len(parts) - 1], None],
            [part / sum(parts) for part in parts],
            strict=True,
        )
    )
    allocated, expected = Counter(), {}
    for shard in range(7):
        while allocated.total() < blocks * (shard + 1) // 7:
            allocated[
                max(
                    shares,
                    key=lambda source: shares[source] / (2 * allocated[source] + 1),
                )
            ] += 1
        expected |= {(source, shard): allocated[source] for source in shares}
    quotas_df = cumulative_quotas(
        create_df(spark, "source string, share double", shares.items()),
        len(shares),
        blocks,
        7,
    )
    assert {
        (row.source, row.shard): row.blocks for row in quotas_df.collect()
    } == expected


def test_each_source_is_within_tolerance_of_capped_target(mix, rows):
    plan = mix.plan().collect()
    targets = reference_targets(rows)
    assert sorted((row.doc_id, row.size) for row in plan) == [
        (doc_id, len(split_into_words(text))) for doc_id, text, _ in rows
    ]
    assert all(
        0 <= row.taken <= 2 * row.size
        and row.target == pytest.approx(targets[row.source])
        for row in plan
    )
    for source, target in targets.items():
        source_rows = [row for row in plan if row.source == source]
        assert sum(row.taken for row in source_rows) == pytest.approx(target, rel=0.003)
        assert (
            sum(row.size > 0 and row.taken % row.size > 0 for row in source_rows) <= 2
        )


def test_shards_are_balanced_and_meet_quotas(mix):
    quotas = mix.quotas().collect()
    tokens = Counter()
    blocks = Counter()
    for row in mix.plan().collect():
        for piece in row.pieces:
            assert 0 <= piece.start < piece.end <= row.size
            tokens[row.source, piece.shard] += piece.end - piece.start
    for quota in quotas:
        blocks[quota.shard] += quota.blocks
        assert (
            0
            <= quota.blocks * quota.block_tokens - tokens[quota.source, quota.shard]
            < quota.block_tokens
        )
    assert (
        len(blocks) == MIX.shards and max(blocks.values()) - min(blocks.values()) <= 1
    )


def test_document_repeat_counts_match_plan(mix):
    copies = Counter(row.doc_id for row in mix.documents().collect())
    for row in mix.plan().filter("size > 0").collect():
        assert (
            abs(copies[row.doc_id] * row.size - row.taken) < row.size
            and copies[row.doc_id] <= 2
        )


def test_mix_depends_on_seed_not_row_order_or_partitioning(spark, mix, rows):
    conflicting_columns = {
        name: F.lit(name) for name in ("size", "key", "draw", "target", "taken")
    }
    docs = (
        create_df(spark, SOURCE_TEXT_SCHEMA, reversed(rows))
        .repartition(5)
        .withColumns(conflicting_columns)
    )
    reordered_mix = Mix(docs, MIX)
    assert collect_by_doc_id(reordered_mix.plan(), "pieces") == collect_by_doc_id(
        mix.plan(), "pieces"
    )
    mixed_df = reordered_mix.documents()
    assert mixed_df.columns == docs.columns and set(
        collect_by_doc_id(mixed_df, *conflicting_columns)
    ) == {tuple(conflicting_columns)}
    assert collect_by_doc_id(
        Mix(docs, replace(MIX, seed=1)).plan(), "taken"
    ) != collect_by_doc_id(mix.plan(), "taken")


def test_named_weights_with_null_and_duplicate_rows(spark):
    duplicate_rows = [(1, "a b", "x"), (None, "a b", None)] * 30
    docs = create_df(
        spark,
        SOURCE_TEXT_SCHEMA,
        [*duplicate_rows, (2, "a " * 40, "other"), (3, None, "z")],
    )
    tokens_by_source = Counter()
    for row in (
        Mix(docs, MixSettings({"x": 3, None: 1, "z": 5, "absent": 9}, scale=0.25))
        .plan()
        .collect()
    ):
        tokens_by_source[row.source] += row.taken
    assert tokens_by_source == {"x": 30, None: 10, "other": 0, "z": 0}


@pytest.mark.parametrize("scale, copies", [(0.5, 150), (1.5, 450)])
def test_sources_of_identical_rows_meet_targets_with_whole_documents(
    spark, scale, copies
):
    distinct_rows = [(1, "a b", "x"), (None, "c d", None)]
    docs = (
        create_df(spark, SOURCE_TEXT_SCHEMA, distinct_rows * 300)
        .repartition(5)
        .withColumn("serial", F.create_map(F.lit(1), F.lit(2)))
    )
    mixed_df = Mix(docs, MixSettings((1,), scale=scale, max_repeats=2)).documents()
    assert mixed_df.columns == docs.columns
    assert Counter(row[:3] for row in mixed_df.collect()) == dict.fromkeys(
        distinct_rows, copies
    )


@pytest.mark.parametrize("rows", [[], [(1, None, None), (2, " ", "a")]])
def test_corpus_without_words_produces_empty_mix(spark, rows):
    mix = Mix(create_df(spark, SOURCE_TEXT_SCHEMA, rows), MIX)
    assert (
        collect_by_doc_id(mix.plan(), "size", "target", "taken")
        == [(0, 0, 0)] * len(rows)
        and mix.documents().isEmpty()
    )


@pytest.mark.parametrize(
    "change", [{"weights": ()}, {"weights": {"a": -1}}, {"scale": -1}, {"shards": 0}]
)
def test_rejects_invalid_settings(change):
    with pytest.raises(ValueError):
        replace(MIX, **change)
