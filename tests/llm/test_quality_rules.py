"""Tests for quality rule counts against a pure-Python reference, and for rule thresholds."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import example, given
from hypothesis import strategies as st

from shelfcast.llm.learning.logistic import LogisticModel
from shelfcast.llm.quality_rules import BUCKET_BITS, apply_quality_rules
from shelfcast.llm.text_statistics import basic_counts, profile
from shelfcast.llm.texts import Texts
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_text_df,
    split_into_words,
)

TEXT_FRAGMENTS = ["a", "a ", "b ", "A ", "é\u00a0", "😀", "\n", "\r\n", " ", "|", "#<"]
BATCH_STRATEGY = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
    min_size=1,
    max_size=6,
)


def plain_counts(text):
    words = split_into_words(text)
    lines = [line for line in (text or "").split("\n") if split_into_words(line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@given(BATCH_STRATEGY)
@example(EDGE_CASE_TEXTS)
@example(["a b a", "b a b a", "a a a a", "a a a"])
def test_counts_match_python_reference(texts):
    actual = basic_counts(Texts(pa.array(["cut off", *texts], pa.string())[1:]))
    assert list(zip(*actual.values(), strict=True)) == list(map(plain_counts, texts))


@given(BATCH_STRATEGY)
def test_statistics_are_independent_of_batching(texts):
    batched = np.column_stack(
        list(profile(Texts(pa.array(texts, pa.string()))).values())
    )
    unbatched = [
        np.concatenate(list(profile(Texts(pa.array([text], pa.string()))).values()))
        for text in texts
    ]
    assert np.array_equal(batched, unbatched)


def test_thresholds_are_inclusive(spark):
    words = [f"w{number}" for number in range(100)]
    texts = [
        " ".join(part)
        for part in (
            words[:49],
            words[:50],
            words[:75] + words[:25],
            words[:74] + words[:25],
            [],
        )
    ]
    neutral_model, rejecting_model = (
        LogisticModel(np.zeros(1 << BUCKET_BITS), intercept)
        for intercept in (0.0, -0.1)
    )
    expected_failed = [True, False, False, True, True]
    docs = create_text_df(spark, texts)
    assert collect_by_doc_id(
        apply_quality_rules(docs, neutral_model), "base_failed", "kept"
    ) == [(failed, not failed) for failed in expected_failed]
    assert collect_by_doc_id(
        apply_quality_rules(docs, rejecting_model), "base_failed", "kept"
    ) == [(failed, False) for failed in expected_failed]
