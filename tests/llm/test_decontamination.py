"""Tests for benchmark contamination detection against a brute-force n-gram comparison."""

import random
import re
from itertools import groupby

import pytest

from shelfcast.llm.decontamination import find_contamination
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_df,
    collect_by_doc_id,
    create_text_df,
    prose,
)

ITEM_SCHEMA = "item_id bigint, text string"


def find_normalized_words(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return list(re.finditer(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased))


def reference_contamination(text, items, window_size):
    matches = find_normalized_words(text)
    hit_positions = set()
    matched_ids = set()
    words = [match[0] for match in matches]
    for item_id, item_text in items:
        item_words = [match[0] for match in find_normalized_words(item_text)]
        for window in (
            [
                item_words[i : i + window_size]
                for i in range(max(len(item_words) - window_size + 1, 1))
            ]
            if item_words
            else []
        ):
            for i in (
                i for i in range(len(words)) if words[i : i + len(window)] == window
            ):
                hit_positions.update(range(i, i + len(window)))
                matched_ids.add(item_id)
    runs = [
        list(run)
        for is_hit, run in groupby(range(len(words)), hit_positions.__contains__)
        if is_hit
    ]
    spans = [
        (run[0], run[-1] + 1, matches[run[0]].start(), matches[run[-1]].end())
        for run in runs
    ]
    return (
        len(words),
        len(hit_positions),
        bool(hit_positions),
        sorted(str(item_id) for item_id in matched_ids - {None}),
        spans,
    )


@pytest.mark.parametrize("max_windows", [10_000, 60])
def test_contamination_matches_brute_force_with_single_or_multiple_automata(
    spark, max_windows
):
    rng = random.Random(1)
    common_words = ["a", "B", "É", "😀"]
    rare_words = [f"w{number}" for number in range(90)]

    def make_text(length, words):
        return "".join(
            word + rng.choice([" ", ", ", "\n", "_", " -- "])
            for word in rng.choices(words, k=length)
        )

    items = [
        (item_id, make_text(rng.randint(3, 7), common_words))
        for item_id in range(8, 20)
    ]
    items += [
        (20, " ".join(rare_words)),
        (21, "w7"),
        (21, "w8 w9"),
        (None, "w11"),
        (22, None),
        (23, "?!"),
        (24, items[0][1]),
    ]
    texts = [
        *(
            make_text(40, common_words * 30 + rare_words + ["b", "é", "new"])
            for _ in range(120)
        ),
        *EDGE_CASE_TEXTS,
        *["W7!"] * 50,
    ]
    benchmark = create_df(spark, ITEM_SCHEMA, items * 2)
    result_df = find_contamination(
        create_text_df(spark, texts), benchmark, window_words=4, max_windows=max_windows
    )
    expected = [reference_contamination(text, items, 4) for text in texts]
    assert (
        collect_by_doc_id(
            result_df, "n_words", "n_hit", "contaminated", "items", "spans"
        )
        == expected
    )


def test_locates_question_and_answer_spans_in_long_text(spark):
    question = "which river runs through the old town and past the mill"
    items = create_df(
        spark,
        "name string, question string, answer string",
        [("q1", question, "The Ölbach")],
    )
    quoted = "Which RIVER runs,\nthrough the old town -- and past the"
    text = f"{prose(1, 100_000)} {quoted} bridge? the  Ölbach."
    docs = create_text_df(spark, [text, question[:30], question[30:]])
    result_df = find_contamination(
        docs, items, item_key="name", item_texts=["question", "answer"]
    )
    actual = collect_by_doc_id(result_df, "items", "spans")
    assert [text[span.start : span.end] for span in actual[0][1]] == [
        quoted,
        "the  Ölbach",
    ]
    assert [items for items, _ in actual] == [["q1"], [], []]


def test_empty_benchmark_flags_no_documents(spark):
    result_df = find_contamination(
        create_text_df(spark, ["a b", None]), create_df(spark, ITEM_SCHEMA, [])
    )
    assert collect_by_doc_id(result_df, "n_words", "contaminated") == [
        (2, False),
        (0, False),
    ]
