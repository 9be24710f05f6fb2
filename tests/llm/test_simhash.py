"""Tests for SimHash fingerprints, the grid join and near-duplicate groups against brute-force references."""

import random
import re
from itertools import combinations, product

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shelfcast.llm.popcount_grid import find_close_pairs
from shelfcast.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    near_duplicate_groups,
)
from shelfcast.operators import keyed
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    create_df,
    collect_by_doc_id,
    create_text_df,
    prose,
    split_into_words,
)

UINT64_MASK = 2**64 - 1


def reference_fingerprint(text, shingle_size=3):
    words = split_into_words(
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = (
        [
            " ".join(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, 1))
        ]
        if words
        else []
    )
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
        )
    )


def to_signed_int64(value):
    return value - 2**64 if value >= 2**63 else value


def reference_pairs(fingerprints, max_distance):
    return {
        (a, b)
        for a, b in combinations(sorted(set(fingerprints)), 2)
        if ((a ^ b) & UINT64_MASK).bit_count() <= max_distance
    }


def collect_pairs(spark, fingerprints, *args):
    pairs_df = find_close_pairs(
        create_df(spark, "fingerprint bigint", zip(set(fingerprints))), *args
    )
    return set(map(tuple, pairs_df.collect()))


@given(st.text("aB É\u00a0\x1c\t\n", max_size=40), st.integers(1, 5))
def test_fingerprint_is_bitwise_majority_of_shingle_hashes(text, width):
    assert fingerprint(text.encode(), width) == reference_fingerprint(text, width)


@pytest.mark.parametrize("distance, segment_bits", [(0, 4), (1, 2), (2, 4), (3, 8)])
def test_grid_join_finds_exactly_the_pairs_within_hamming_distance(
    spark, distance, segment_bits
):
    rng = random.Random(distance)
    centres = [0, UINT64_MASK, 1 << 63, *(rng.getrandbits(64) for _ in range(5))]
    flip_masks = [
        sum(1 << bit for bit in rng.sample([0, 1, 2, 5, 30, 31, 60, 62, 63], k))
        for k in [0, 1, 2, 3, 4] * 6
    ]
    fingerprints = [
        to_signed_int64(centre ^ mask) for centre in centres for mask in flip_masks
    ]
    assert collect_pairs(
        spark, fingerprints, distance, segment_bits
    ) == reference_pairs(fingerprints, distance)


def test_refining_oversized_grid_cell_preserves_all_pairs(spark):
    same_cell = [
        sum(1 << (4 * segment + bit) for segment, bit in enumerate(bits))
        for bits in product(range(4), repeat=4)
    ]
    fingerprints = [*same_cell, 0x1113, -5, -6]
    assert collect_pairs(spark, fingerprints, 2, 4, 3) == reference_pairs(
        fingerprints, 2
    )


@pytest.mark.parametrize("broadcast_bytes", [keyed.MAX_BROADCAST_BYTES, 0])
def test_groups_are_connected_components(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(keyed, "MAX_BROADCAST_BYTES", broadcast_bytes)
    words = split_into_words(prose(1, 900))
    overlapping_texts = [
        " ".join(words[start : start + 800]) for start in range(0, 100, 2)
    ]
    texts = [
        *map(prose, range(10)),
        *overlapping_texts,
        *EDGE_CASE_TEXTS,
        *[prose(3).upper()] * 40,
        prose(2, 30_000),
    ]
    fingerprints = [reference_fingerprint(text) for text in texts]
    min_doc_ids = {fp: fingerprints.index(fp) for fp in fingerprints}
    for a, b in list(reference_pairs(fingerprints, 2)) * len(fingerprints):
        min_doc_ids[a] = min_doc_ids[b] = min(min_doc_ids[a], min_doc_ids[b])
    groups = [min_doc_ids[fp] for fp in fingerprints]
    assert any(
        ((fp ^ fingerprints[group]) & UINT64_MASK).bit_count() > 2
        for fp, group in zip(fingerprints, groups, strict=True)
    )
    actual = collect_by_doc_id(
        near_duplicate_groups(create_text_df(spark, texts)),
        "fingerprint",
        "component_id",
        "component_size",
    )
    assert actual == [
        (fp, group, groups.count(group))
        for fp, group in zip(fingerprints, groups, strict=True)
    ]


def test_deduplication_keeps_one_row_per_group_with_null_and_duplicate_keys(spark):
    a, b, c, d = map(prose, range(4))
    rows = [
        (5, a),
        (5, a),
        (7, a),
        (None, a),
        (7, b),
        (None, c),
        (None, c),
        (9, None),
        (8, ""),
        (5, d),
    ]
    conflicting_columns = {
        name: F.lit(name)
        for name in ("key", "fingerprint", "root", "row", "component_id", "a.b")
    }
    docs = create_df(spark, TEXT_SCHEMA, rows).withColumns(conflicting_columns)
    deduplicated_df = drop_near_duplicates(docs)
    expected = [
        (*row, *conflicting_columns)
        for row in [(5, a), (7, b), (None, c), (8, ""), (5, d)]
    ]
    assert deduplicated_df.dtypes == docs.dtypes and sorted(
        map(tuple, deduplicated_df.collect()), key=str
    ) == sorted(expected, key=str)


def test_empty_input_returns_no_groups(spark):
    assert (
        near_duplicate_groups(
            create_text_df(spark, []).withColumn("fingerprint", F.lit("x"))
        ).collect()
        == []
    )
