"""Corpus table readers and the settings shared by the named queries and the pipeline."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.llm.learning.logistic import LogisticModel
from shelfcast.llm.mixing import MixSettings
from shelfcast.llm.quality_rules import fit_ngram_quality
from shelfcast.llm.simhash import SimHashSettings

SIMHASH = SimHashSettings(shingle_words=3, max_distance=2)
BENCHMARK_WINDOW_WORDS = 10
MIX = MixSettings(weights=(3, 1, 2), scale=1.5, max_repeats=2)
SHARDS = 256
URL_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read all columns of a corpus table: ``documents``, ``labels``, ``benchmark`` or ``pages``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def corpus_quality_model(spark: SparkSession, data_dir: str) -> LogisticModel:
    """Fit the n-gram model used by the quality rules on the labeled documents in ``data_dir``."""
    labels_df = read_corpus_table(spark, data_dir, "labels").select("doc_id", "quality")
    return fit_ngram_quality(read_corpus_table(spark, data_dir, "documents"), labels_df)
