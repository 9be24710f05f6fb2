"""Build a sharded training mix from raw documents.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER

Each stage reads the full output of the previous stage and returns input rows unmodified, including any extra columns;
only the last stage adds columns. Every stage accepts empty input. Stage outputs are persisted as Parquet, so losing
an executor recomputes at most part of one stage, and an interrupted run resumes after the last completed stage.
"""

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm import corpus
from shelfcast.llm.decontamination import find_contamination
from shelfcast.llm.mixing import Mix
from shelfcast.llm.quality_rules import apply_quality_rules
from shelfcast.llm.sharding import assign_shards, repartition_by_shard
from shelfcast.llm.simhash import drop_near_duplicates
from shelfcast.session import build_session, make_scratch_path, unique_name
from shelfcast.sources.folders import Folder


def keep_good(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null and empty texts. Duplicates get the same outcome."""
    model = corpus.corpus_quality_model(spark, corpus_dir)
    return (
        apply_quality_rules(_wrap_row_with_text(docs), model)
        .filter("kept")
        .select("row.*")
    )


def keep_one_of_each(
    spark: SparkSession, docs: DataFrame, corpus_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the smallest id per group. Texts with no words form one group."""
    return drop_near_duplicates(docs, settings=corpus.SIMHASH)


def keep_uncontaminated(
    spark: SparkSession, docs: DataFrame, corpus_dir: str
) -> DataFrame:
    """Drop documents that share a word n-gram with any benchmark item. Null and empty texts are kept."""
    benchmark = corpus.read_corpus_table(spark, corpus_dir, "benchmark")
    flagged = find_contamination(
        _wrap_row_with_text(docs), benchmark, window_words=corpus.BENCHMARK_WINDOW_WORDS
    )
    return flagged.filter("NOT contaminated").select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Downsample or upsample whole documents so that each source, including null, approaches its target word count."""
    return Mix(docs, corpus.MIX).documents()


def shard(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Add or replace ``slot`` and ``shard``, then repartition by shard. Equal ids, including null, share a shard."""
    return repartition_by_shard(assign_shards(docs, corpus.SHARDS))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_rules", keep_good),
    ("near_dedup", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(
    spark: SparkSession, corpus_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run ``STAGES`` on the documents in ``corpus_dir`` and return the persisted output of the last stage.

    Outputs are written to ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. Stages
    already completed there are skipped, so use a new directory for new input.
    """
    output = Folder(spark, output_dir or make_scratch_path(spark, "corpus_pipeline"))
    docs = corpus.read_corpus_table(spark, corpus_dir, "documents")
    for name, stage in STAGES:
        if not output.find(f"{name}.done"):
            attempt_dir = unique_name(name)
            stage(spark, docs, corpus_dir).write.parquet(output / attempt_dir)
            output.write_new(f"{name}.done", attempt_dir)
        docs = spark.read.parquet(output / output.read_text(f"{name}.done"))
    return docs


def _wrap_row_with_text(docs: DataFrame) -> DataFrame:
    """Select ``text`` and a ``row`` struct of all input columns, so that added columns cannot overwrite them."""
    return docs.select("text", F.struct("*").alias("row"))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, decontaminate, mix and shard a corpus."
    )
    parser.add_argument(
        "corpus_folder",
        help="holds documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output_folder", help="gets a subfolder for each stage")
    arguments = parser.parse_args()
    print(
        f"{run(build_session(), arguments.corpus_folder, arguments.output_folder).count()} documents in the mix"
    )
