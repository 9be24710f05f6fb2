"""Quality rules with fixed thresholds on text length, repetition and a calibrated quality probability.

The probability comes from logistic regression over hashed word and character n-grams. Counts and probability are
computed together, in one pass over Arrow batches without a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.columns import named, with_text_fields
from shelfcast.llm.learning.logistic import LogisticModel, fit_logistic
from shelfcast.llm.learning.samples import SampleLimits, draw_sample
from shelfcast.llm.learning.sparse import SPARSE_FIELDS, SparseRows
from shelfcast.llm.text_statistics import basic_counts, equals_next_word
from shelfcast.llm.texts import Texts, digests, next_in_segment

BUCKET_BITS = 18
# Odd multipliers: FOLD combines the next symbol into an n-gram hash, and SPREAD mixes the hash into its high bits.
FOLD = np.uint32(0x01000193)
SPREAD = np.uint32(0x9E3779B1)
# All bigrams of two identical words share this hash, so repetition is detected even for out-of-vocabulary words.
REPEATED_WORD_HASH = 1
# Smoothing term added to each text's n-gram count to cap the weight of a single n-gram in very short texts.
PADDING = 20
SAMPLE_LIMITS = SampleLimits(rows=1500, text_bytes=6 * 1024 * 1024)

COUNT_FIELDS = dict.fromkeys(
    ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"), "bigint"
)


@dataclass(frozen=True)
class Thresholds:
    """Inclusive thresholds that a text must meet to pass the quality rules."""

    least_words: int = 50
    most_repeat_percent: int = 50
    least_probability: float = 0.5


def fit_ngram_quality(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    bound: SampleLimits = SAMPLE_LIMITS,
    penalty: float = 0.002,
) -> LogisticModel:
    """Train an n-gram quality model on labelled documents, sampling up to ``bound`` per class.

    ``labels`` holds a key and a label (1 for high quality, otherwise 0). See ``draw_sample`` for how invalid labels
    are handled. The model is always 1 MB. If either class is missing, it predicts the smoothed positive rate for
    every text. With no labels it predicts 0.5, so only the count-based rules decide the result.
    """
    sample = draw_sample(
        docs, labels, _ngram_frequencies, SPARSE_FIELDS, bound, key, text
    )
    return fit_logistic(sample, 1 << BUCKET_BITS, penalty)


def apply_quality_rules(
    docs: DataFrame,
    model: LogisticModel,
    text: str = "text",
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Add quality metrics and pass/fail flags computed over each full text. Words are delimited by ASCII whitespace.

    * ``n_words`` and ``word_chars``: number of words and of code points in those words
    * ``n_symbols``: number of characters from the set ``#*$%&|<>``
    * ``n_dup_lines``: number of non-blank lines that duplicate an earlier line
    * ``n_repeat_words``: number of words covered by a word trigram that occurs more than once in the text
    * ``base_failed``: true if the text has too few words or too many repeated words
    * ``probability``: probability that the text is high quality
    * ``kept``: true if ``probability`` meets its threshold and ``base_failed`` is false

    Null or empty text has no words and therefore fails. No rows are dropped, and duplicate rows get identical
    results. Existing columns with these names are overwritten. Empty input produces empty output.
    """

    def compute_metrics(texts: Texts) -> dict[str, np.ndarray]:
        return basic_counts(texts) | {
            "probability": model.probabilities(_ngram_families(texts))
        }

    n_words = F.col("n_words")
    n_repeats = F.col("n_repeat_words")
    base_failed = (n_words < thresholds.least_words) | (
        100 * n_repeats > thresholds.most_repeat_percent * n_words
    )
    passed = ~base_failed & (F.col("probability") >= thresholds.least_probability)
    with_metrics = with_text_fields(
        docs, compute_metrics, COUNT_FIELDS | {"probability": "double"}, named(text)
    )
    return with_metrics.withColumns({"base_failed": base_failed, "kept": passed})


def _ngram_families(texts: Texts) -> Iterator[SparseRows]:
    """Yield separately normalized frequencies of words, word bigrams, character bigrams and character trigrams."""
    words = texts.words
    hashes = digests(
        words.distinct.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    )
    unigrams = hashes.astype(np.uint32)[words.codes]
    yield _to_bucket_frequencies(unigrams, words.offsets)
    bigrams = unigrams + FOLD * next_in_segment(unigrams, words.offsets)
    yield _to_bucket_frequencies(
        np.where(equals_next_word(words), REPEATED_WORD_HASH, bigrams), words.offsets
    )
    ngrams = code_points = np.frombuffer(texts.data.decode().encode("utf-32-le"), "<u4")
    for _ in range(2):
        ngrams = code_points + FOLD * next_in_segment(ngrams, texts.character_offsets)
        yield _to_bucket_frequencies(ngrams, texts.character_offsets)


def _to_bucket_frequencies(hashes: np.ndarray, offsets: np.ndarray) -> SparseRows:
    counts = np.diff(offsets)
    frequencies = np.repeat((1 / (counts + PADDING)).astype(np.float32), counts)
    return SparseRows(offsets, hashes * SPREAD >> (32 - BUCKET_BITS), frequencies)


def _ngram_frequencies(texts: Texts) -> dict[str, pa.Array]:
    entries = [
        (rows.per_entry(np.arange(len(texts))), rows.buckets, rows.amounts)
        for rows in _ngram_families(texts)
    ]
    return SparseRows.summed(
        *map(np.concatenate, zip(*entries, strict=True)), len(texts)
    ).to_arrow()
