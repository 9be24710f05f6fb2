"""Tests for token-to-section attribution against a brute-force reference that uses Hugging Face tokenizer offsets."""

import os
import random

import pytest
import tokenizers
from pyspark.sql import functions as F

from shelfcast.llm.token_counts import (
    ATTRIBUTION_RULES,
    SECTIONS_SCHEMA,
    Tokenizer,
    count_tokens,
    concat_fields_with_sections,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    create_df,
    collect_by_doc_id,
    create_text_df,
    prose,
)

SAMPLES = [
    *map(prose, range(5)),
    *EDGE_CASE_TEXTS,
    "it's <|endoftext|> 日本語のテキスト\n\n\n  x\n",
]
SECTIONED_TEXT_SCHEMA = f"{TEXT_SCHEMA}, parts {SECTIONS_SCHEMA}"


@pytest.fixture(scope="module")
def token_spans():
    reference_tokenizer = tokenizers.Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    reference_tokenizer.encode_special_tokens = True
    reference_tokenizer.post_processor = tokenizers.processors.ByteLevel(
        trim_offsets=False
    )
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).offsets


@pytest.mark.parametrize("rule", ["first", "middle", "last"])
def test_attributes_tokens_to_sections_by_anchor_character(spark, token_spans, rule):
    rng, rows, expected = random.Random(1), [], []
    for doc_id, text in enumerate(SAMPLES):
        tokens = [range(*span) for span in token_spans(text)]
        anchor_offsets = [
            token[{"first": 0, "middle": (len(token) - 1) // 2, "last": -1}[rule]]
            for token in tokens
        ]
        section_ranges = [
            range(*sorted(rng.choices(range(len(text or "") + 1), k=2)))
            for _ in range(30)
        ]
        rows.append(
            (
                doc_id,
                text,
                [("part", section.start, section.stop) for section in section_ranges],
            )
        )
        token_counts = [
            sum(offset in section for offset in anchor_offsets)
            for section in section_ranges
        ]
        crossing_counts = [
            sum(0 < len(set(token) & set(section)) < len(token) for token in tokens)
            for section in section_ranges
        ]
        sections = [
            (*section, *counts)
            for section, *counts in zip(
                rows[-1][2], token_counts, crossing_counts, strict=True
            )
        ]
        expected.append((len(tokens), sections))
    counts_df = count_tokens(
        create_df(spark, SECTIONED_TEXT_SCHEMA, rows),
        Tokenizer.load(),
        sections=F.col("parts"),
        rule=rule,
    )
    assert collect_by_doc_id(counts_df, "n_tokens", "sections") == expected


@pytest.mark.parametrize("rule", ATTRIBUTION_RULES)
def test_line_sections_cover_text_and_sum_to_total_tokens(spark, token_spans, rule):
    counts_df = count_tokens(
        create_text_df(spark, SAMPLES), Tokenizer.load(), rule=rule
    )
    actual = collect_by_doc_id(counts_df, "text", "n_tokens", "sections")
    for text, n_tokens, lines in actual:
        assert "".join(text[line.start : line.end] for line in lines) == (text or "")
        assert all("\n" not in text[line.start : line.end - 1] for line in lines)
        assert (
            n_tokens
            == len(token_spans(text))
            == pytest.approx(sum(line.n_tokens for line in lines))
        )


@pytest.mark.parametrize(
    "rule, expected",
    [
        ("first", [1, 0, 0]),
        ("middle", [0, 0, 1]),
        ("last", [0, 0, 1]),
        ("proportional", [0.4, 0, 0.6]),
    ],
)
def test_token_spanning_two_fields_follows_attribution_rule(spark, rule, expected):
    docs = create_df(
        spark,
        "doc_id bigint, title string, note string, body string",
        [(1, "he", None, "llo")],
    )
    text, fields = concat_fields_with_sections("title", "note", "body", separator="")
    [sections] = collect_by_doc_id(
        count_tokens(docs, Tokenizer.load(), text, fields, rule), "sections"
    )
    assert [section.n_tokens for section in sections] == pytest.approx(expected)
    assert [(section.name, section.n_crossing) for section in sections] == [
        ("title", 1),
        ("note", 0),
        ("body", 1),
    ]


def test_clamps_invalid_sections_to_text_bounds(spark):
    invalid_sections = [("wide", -5, 99), (None, None, None), ("backwards", 2, 1), None]
    rows = [(1, "a b", invalid_sections), (2, "a", None), (3, None, [])]
    counts_df = count_tokens(
        create_df(spark, SECTIONED_TEXT_SCHEMA, rows),
        Tokenizer.load(),
        sections=F.col("parts"),
    )
    full_span = (None, 0, 3, 2, 0)
    assert collect_by_doc_id(counts_df, "sections") == [
        [("wide", 0, 3, 2, 0), full_span, ("backwards", 2, 2, 0, 0), full_span],
        [],
        [],
    ]


def test_tokenizes_over_a_million_consecutive_spaces():
    lengths = Tokenizer.load().token_lengths("a" + " " * 1_100_000 + "word")
    assert (len(lengths), lengths[-1]) == (1_100_001, len(" word"))


def test_rejects_unknown_attribution_rule(spark):
    with pytest.raises(ValueError, match="rule"):
        count_tokens(create_text_df(spark, []), Tokenizer.load(), rule="longest")
