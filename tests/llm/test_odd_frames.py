"""Contract tests for operators that add columns: edge-case rows, column name conflicts and empty DataFrames."""

import pytest
from pyspark.sql import functions as F

from shelfcast.llm.corpus import URL_RULES
from shelfcast.llm.decontamination import find_contamination
from shelfcast.llm.quality_classifier import fit_quality_trees, score_quality
from shelfcast.llm.quality_rules import apply_quality_rules, fit_ngram_quality
from shelfcast.llm.secret_scan import scan_secrets
from shelfcast.llm.sharding import assign_shards
from shelfcast.llm.token_counts import Tokenizer, count_tokens
from shelfcast.llm.toxicity import fit_toxicity, score_toxicity
from shelfcast.llm.url_filter import RULE_SCHEMA, index_rules, judge_urls
from shelfcast.session import create_small_df
from tests.llm.corpora import (
    LABEL_SCHEMA,
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    create_df,
    make_quality_dataset,
    create_text_df,
    prose,
)


def make_fitted_args_factory(fit):
    texts, labels = make_quality_dataset(40)
    return lambda spark: [
        fit(
            create_text_df(spark, texts),
            create_df(spark, LABEL_SCHEMA, enumerate(labels)),
        )
    ]


ARGUMENT_FACTORIES = {
    judge_urls: lambda spark: [
        index_rules(create_small_df(spark, RULE_SCHEMA, URL_RULES)),
        "text",
    ],
    assign_shards: lambda spark: [4],
    scan_secrets: lambda spark: [],
    score_toxicity: make_fitted_args_factory(fit_toxicity),
    apply_quality_rules: make_fitted_args_factory(fit_ngram_quality),
    score_quality: make_fitted_args_factory(fit_quality_trees),
    find_contamination: lambda spark: [
        create_df(spark, "item_id bigint, text string", [(1, prose(1, 20))])
    ],
    count_tokens: lambda spark: [Tokenizer.load()],
}


@pytest.fixture(
    scope="module", params=ARGUMENT_FACTORIES, ids=lambda function: function.__name__
)
def operator(request, spark):
    args = ARGUMENT_FACTORIES[request.param](spark)
    return lambda docs: request.param(docs, *args)


def test_preserves_edge_case_rows_and_gives_duplicates_identical_results(
    spark, operator
):
    rows = [
        (None, None),
        (None, ""),
        *enumerate([*EDGE_CASE_TEXTS, prose(1), prose(2, 60_000), "x" * 300_000]),
    ]
    actual = operator(
        create_df(spark, TEXT_SCHEMA, rows + rows[::-1]).coalesce(1)
    ).collect()
    assert [row[:2] for row in actual[: len(rows)]] == rows and actual == actual[::-1]
    assert actual[0][2:] == actual[1][2:]


def test_overwrites_conflicting_columns_and_preserves_others(spark, operator):
    docs = create_text_df(spark, [prose(1), None])
    baseline_df = operator(docs)
    extra_columns = {
        "a.b`c": F.lit(1),
        "key": F.lit(None).cast("string"),
        "tags": F.create_map(F.lit("k"), F.lit(2)),
    }
    result_df = operator(
        docs.withColumns(
            {name.upper(): F.lit("old") for name in baseline_df.columns[2:]}
            | extra_columns
        )
    )
    assert len(result_df.columns) == len(baseline_df.columns) + len(extra_columns)
    assert result_df.select(*baseline_df.columns).collect() == baseline_df.collect()
    assert [
        tuple(row[name] for name in extra_columns) for row in result_df.collect()
    ] == [(1, None, {"k": 2})] * 2


def test_empty_input_returns_empty_df_with_output_schema(spark, operator):
    empty_df = operator(create_text_df(spark, []))
    assert (
        empty_df.collect() == []
        and empty_df.dtypes == operator(create_text_df(spark, ["a"])).dtypes
    )


def test_treats_invalid_utf8_as_replacement_characters(spark, operator):
    malformed_df = spark.sql(
        "SELECT 0L AS doc_id, CAST(X'6120FF2062' AS string) AS text"
    )
    assert (
        operator(malformed_df).drop("text").collect()
        == operator(create_text_df(spark, ["a \ufffd b"])).drop("text").collect()
    )
