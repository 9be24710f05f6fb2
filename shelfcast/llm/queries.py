"""Queries that apply each operator to a full table in a corpus directory, returning one row per input row."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm import corpus
from shelfcast.llm.corpus import corpus_quality_model, read_corpus_table
from shelfcast.llm.decontamination import find_contamination
from shelfcast.llm.learning.samples import in_fold
from shelfcast.llm.mixing import Mix
from shelfcast.llm.quality_classifier import fit_quality_trees, score_quality
from shelfcast.llm.quality_rules import COUNT_FIELDS, apply_quality_rules
from shelfcast.llm.secret_scan import NOVEL, SECRET_PATTERNS, scan_secrets
from shelfcast.llm.sharding import assign_shards, repartition_by_shard
from shelfcast.llm.simhash import near_duplicate_groups
from shelfcast.llm.token_counts import Tokenizer, count_tokens
from shelfcast.llm.toxicity import fit_toxicity, score_toxicity
from shelfcast.llm.url_filter import RULE_SCHEMA, index_rules, judge_urls
from shelfcast.session import create_small_df


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash fingerprint and near-duplicate group."""
    groups = near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"), settings=corpus.SIMHASH
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, best-matching rule and verdict. Pages that match no rule are allowed."""
    rules = index_rules(create_small_df(spark, RULE_SCHEMA, corpus.URL_RULES))
    results = judge_urls(read_corpus_table(spark, data_dir, "pages"), rules)
    return results.select("page_id", "host", "path", "rule", "verdict")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts by kind, a hash of known-pattern spans, and all spans as kind:start:end."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    pattern_matches = F.filter("secrets", lambda span: span.kind != NOVEL)
    return scan_secrets(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *map(_count_secrets_of_kind, SECRET_PATTERNS),
        F.sha2(format_spans(pattern_matches), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        _count_secrets_of_kind(NOVEL),
        F.array_max("secrets.novelty").alias("max_novelty"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability. One fifth of the documents are held out from training."""
    return _fit_and_score(
        spark,
        data_dir,
        "toxic",
        in_fold(F.col("doc_id"), 5, 0),
        fit_toxicity,
        score_toxicity,
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality probability. One third of the documents are held out from training."""
    return _fit_and_score(
        spark,
        data_dir,
        "quality",
        in_fold(F.col("doc_id"), 3, 1),
        fit_quality_trees,
        score_quality,
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, and whether it passes the quality rules."""
    scored = apply_quality_rules(
        read_corpus_table(spark, data_dir, "documents"),
        corpus_quality_model(spark, data_dir),
    )
    return scored.select("doc_id", *COUNT_FIELDS, "base_failed", "kept", "probability")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark contamination: overlapping word count, spans and a hash of matched items."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(
        docs, benchmark, window_words=corpus.BENCHMARK_WINDOW_WORDS
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
        "spans",
    )


def line_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return token counts per document and per line."""
    token_counts = count_tokens(
        read_corpus_table(spark, data_dir, "documents"), Tokenizer.load()
    )
    return token_counts.select("doc_id", "n_tokens", "sections")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and shard assignments, with its source's size and target."""
    plan = Mix(read_corpus_table(spark, data_dir, "documents"), corpus.MIX).plan()
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "pieces"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents with their slot and shard assignments, repartitioned by shard."""
    return repartition_by_shard(
        assign_shards(read_corpus_table(spark, data_dir, "documents"), corpus.SHARDS)
    )


def _count_secrets_of_kind(kind: str) -> Column:
    return (
        F.size(F.filter("secrets", lambda span: span.kind == kind))
        .cast("bigint")
        .alias(f"n_{kind}")
    )


def _fit_and_score(
    spark: SparkSession,
    data_dir: str,
    label_col: str,
    is_holdout: Column,
    fit_fn: Callable,
    score_fn: Callable,
) -> DataFrame:
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_fn(
        docs,
        read_corpus_table(spark, data_dir, "labels")
        .filter(~is_holdout)
        .select("doc_id", label_col),
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return score_fn(docs, model, score="score").select(
        "doc_id", is_holdout.alias("held_out"), "score", predicted
    )
