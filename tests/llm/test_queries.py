"""Tests for the named queries on the sample corpus: parity with reference SQL, held-out accuracy and physical plans."""

import zlib
from importlib.resources import files

import duckdb
import pytest
from pyspark.sql import functions as F

from shelfcast.llm import queries
from shelfcast.llm.corpus import read_corpus_table
from tests.llm.corpora import collect_by_doc_id, write_corpus


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.url_verdicts, "url_verdicts"),
        (queries.benchmark_overlap, "benchmark_overlap_counts"),
    ],
)
def test_query_matches_reference_sql(spark, sample_dir, query, statement):
    connection = duckdb.connect()
    for name in ("documents", "benchmark", "pages"):
        connection.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
    expected = connection.sql(
        (files("shelfcast.llm") / "sql" / f"{statement}.sql").read_text(
            encoding="utf-8"
        )
    )
    actual = query(spark, sample_dir).select(*expected.columns).collect()
    assert sorted(map(tuple, actual)) == sorted(expected.fetchall())


@pytest.mark.parametrize(
    "query, label, folds, fold",
    [
        (queries.toxicity_scores, "toxic", 5, 0),
        (queries.quality_scores, "quality", 3, 1),
    ],
)
def test_predicts_held_out_labels_without_leakage(
    spark, sample_dir, tmp_path, query, label, folds, fold
):
    docs, labels = (
        read_corpus_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    predictions = {row.doc_id: row for row in query(spark, sample_dir).collect()}
    held_out_ids = [
        doc_id
        for doc_id in predictions
        if zlib.crc32(str(doc_id).encode()) % folds == fold
    ]
    assert len(predictions) == docs.count() and held_out_ids == [
        doc_id for doc_id, row in predictions.items() if row.held_out
    ]
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in predictions.values()
    )
    is_correct = [
        predictions[row.doc_id].predicted == row[label]
        for row in labels.collect()
        if predictions[row.doc_id].held_out
    ]
    assert sum(is_correct) >= 0.95 * len(is_correct)

    flipped_labels = labels.withColumn(
        label,
        F.when(F.col("doc_id").isin(held_out_ids), 1 - F.col(label)).otherwise(
            F.col(label)
        ),
    )
    rescored_df = query(
        spark,
        write_corpus(
            tmp_path, documents=docs.select("doc_id", "text"), labels=flipped_labels
        ),
    )
    assert collect_by_doc_id(rescored_df, "score") == [
        predictions[doc_id].score for doc_id in sorted(predictions)
    ]


@pytest.mark.parametrize(
    "query",
    [
        queries.url_verdicts,
        queries.secret_spans,
        queries.quality_verdicts,
        queries.benchmark_overlap,
        queries.line_token_counts,
    ],
)
def test_filtered_scan_evaluates_udf_once_without_shuffle(spark, sample_dir, query):
    result_df = query(spark, sample_dir)
    plan = get_executed_plan(result_df.where(F.hash(*result_df.columns) > 0))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
    assert "html" not in plan and "n_chars" not in plan


def test_source_mix_uses_no_python_udfs(spark, sample_dir):
    assert not any(
        keyword in get_executed_plan(queries.source_mix(spark, sample_dir))
        for keyword in ("Python", "Pandas", "Arrow")
    )


def test_fingerprints_are_sixteen_hex_digits(spark, sample_dir):
    groups_df = queries.simhash_groups(spark, sample_dir)
    valid_df = groups_df.where(
        "fingerprint RLIKE '^[0-9a-f]{16}$' AND component_id <= doc_id"
    )
    assert valid_df.count() == read_corpus_table(spark, sample_dir, "documents").count()
