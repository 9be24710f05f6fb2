"""End-to-end pipeline tests on a synthetic corpus with injected low-quality text, duplicates and benchmark passages."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    create_df,
    make_quality_dataset,
    prose,
    split_into_words,
    write_corpus,
)

BENCHMARK_TEXT = prose(9000, 30)
LONG_TEXT = prose(9001, 50_000)
EXTRA_COLUMNS = ("kept", "n_words", "spans", "contaminated", "size", "row", "root")


@pytest.fixture(scope="module")
def corpus(spark):
    texts, labels = make_quality_dataset(300)
    injected_texts = [
        texts[1],
        f"{texts[2]} \n",
        LONG_TEXT,
        f"{LONG_TEXT} more",
        f"{prose(9002)} {BENCHMARK_TEXT}",
        *EDGE_CASE_TEXTS,
    ]
    rows = [
        (doc_id, text, None, ["a", "b", None][doc_id % 3], None)
        for doc_id, text in enumerate(texts + injected_texts)
    ]
    rows += [rows[5], rows[5], (None, prose(9003), "en", "a", 1)]
    return {
        "documents": create_df(spark, DOCUMENT_SCHEMA, rows).withColumns(
            {name: F.lit(name) for name in EXTRA_COLUMNS}
        ),
        "labels": create_df(
            spark, "doc_id bigint, quality int", enumerate(labels[:200])
        ),
        "benchmark": create_df(
            spark, "item_id bigint, text string", [(1, BENCHMARK_TEXT)]
        ),
    }


@pytest.fixture(scope="module")
def folders(spark, corpus, tmp_path_factory):
    input_dir = write_corpus(tmp_path_factory.mktemp("corpus"), **corpus)
    output_dir = tmp_path_factory.mktemp("stages")
    corpus_pipeline.run(spark, input_dir, str(output_dir))
    return input_dir, output_dir


@pytest.fixture(scope="module")
def after(spark, folders):
    _, output_dir = folders
    paths = {
        name: output_dir / (output_dir / f"{name}.done").read_text()
        for name, _ in corpus_pipeline.STAGES
    }
    return {
        name: spark.read.parquet(str(path)).collect() for name, path in paths.items()
    }


def ids(rows):
    return Counter(row.doc_id for row in rows)


def test_each_filter_drops_only_expected_rows(after):
    high_quality_ids = Counter(
        [*(doc_id for doc_id in range(300) if doc_id % 4), *range(300, 305), 5, 5, None]
    )
    assert ids(after["quality_rules"]) == high_quality_ids
    assert ids(after["near_dedup"]) == high_quality_ids - Counter([300, 301, 303, 5, 5])
    assert ids(after["decontamination"]) == ids(after["near_dedup"]) - Counter([304])


def test_mixing_upsamples_small_sources_up_to_2x(after):
    def count_words(stage, source):
        return sum(
            len(split_into_words(row.text))
            for row in after[stage]
            if row.source == source
        )

    assert count_words("mixing", "a") == 2 * count_words("decontamination", "a")
    assert count_words("mixing", "b") == 2 * count_words("decontamination", "b")
    assert max(ids(after["mixing"]).values()) == 2


def test_rows_pass_through_unchanged_and_only_last_stage_adds_columns(corpus, after):
    input_rows = set(corpus["documents"].collect())
    *intermediate_outputs, final_rows = after.values()
    assert all(
        set(rows) <= input_rows
        and list(rows[0].asDict()) == corpus["documents"].columns
        for rows in intermediate_outputs
    )
    assert Counter(row[:-2] for row in final_rows) == Counter(after["mixing"])
    assert len({(row.doc_id, row.shard) for row in final_rows}) == len(ids(final_rows))


def test_rerun_resumes_after_completed_stages(spark, folders, after, monkeypatch):
    stages = [(name, None) for name, _ in corpus_pipeline.STAGES] + [
        ("ids", lambda _, docs, __: docs.select("doc_id"))
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    assert ids(
        corpus_pipeline.run(spark, folders[0], str(folders[1])).collect()
    ) == ids(after["sharding"])


@pytest.mark.parametrize(
    "name, copies",
    [
        ("quality_rules", {3: 2}),
        ("near_dedup", {1: 1, 3: 1}),
        ("decontamination", {1: 1, 2: 1, None: 1, 3: 2}),
        # The mix targets 150% of the total word count, and the two duplicate rows contain all the words.
        ("mixing", {3: 3}),
        ("sharding", {1: 1, 2: 1, None: 1, 3: 2}),
    ],
)
def test_each_stage_handles_edge_case_rows_and_conflicting_columns(
    spark, folders, name, copies
):
    rows = [
        (1, None, None, None, None),
        (2, "", "en", "b", 0),
        (None,) * 5,
        *[(3, LONG_TEXT, "en", "a", len(LONG_TEXT))] * 2,
    ]
    docs = create_df(spark, DOCUMENT_SCHEMA, rows).withColumns(
        {column: F.lit(column) for column in (*EXTRA_COLUMNS, "slot", "shard")}
    )
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs, folders[0])
    assert result_df.columns == docs.columns and ids(result_df.collect()) == copies


def test_empty_tables_pass_through_every_stage(spark, corpus, tmp_path):
    input_dir = write_corpus(
        tmp_path, **{name: df.limit(0) for name, df in corpus.items()}
    )
    result_df = corpus_pipeline.run(spark, input_dir)
    assert result_df.isEmpty() and result_df.columns == [
        *corpus["documents"].columns,
        "slot",
        "shard",
    ]
