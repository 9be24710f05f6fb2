"""Toxicity scoring with a factorization machine over hashed terms.

In addition to a linear weight per term, the model learns pairwise interactions, such as an insult combined with the
mention of a group, each of which is harmless alone. Scoring is a single pass without a shuffle.
"""

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shelfcast.llm.columns import named, with_text_fields
from shelfcast.llm.learning.factorization import FactorizationMachine, fit_factorization
from shelfcast.llm.learning.samples import SampleLimits, draw_sample
from shelfcast.llm.learning.sparse import SPARSE_FIELDS, SparseRows
from shelfcast.llm.texts import (
    WHITE_SPACE,
    Runs,
    Texts,
    digests,
    lengths_to_offsets,
    reduce_segments,
)

SEPARATORS = WHITE_SPACE + string.punctuation.encode()
# Each word yields three terms: the full word and two prefix stems shared with its inflected forms.
STEM_LENGTHS = np.array([4, 6])
TERMS_PER_WORD = 1 + len(STEM_LENGTHS)
# A stem's hash is the dot product of its characters with these, so one cumulative sum hashes all stems of a word.
HASH_MULTIPLIERS = (
    digests(b"character %d" % position for position in range(STEM_LENGTHS[-1])) | 1
)
# A hash collision with a common term masks a predictive one, so buckets far outnumber the terms of a language.
BUCKET_BITS = 31
# Added to each document's word count to limit the weight of a single word in a very short document.
PADDING_WORDS = 50
# The G statistic at which a term's observed log-odds are shrunk by half.
SHRINKAGE_MIDPOINT = 60
# Minimum feature scales: for any term (too small to memorize a wrong label), and for terms in a significant interaction.
MIN_SCALE = 0.03
PAIRED_SCALE = 1.0
# Regularization multiplier for the factors of terms with no significant interaction. Without it, interactions would
# absorb the main effects, and an insult seen only alongside others in training would be missed on its own.
UNPAIRED_FACTOR_PENALTY = 1000
SAMPLE_BOUND = SampleLimits(rows=3000, text_bytes=16 * 1024 * 1024)
# Documents per batch when counting the sample's terms. Batching keeps the intermediate arrays small.
COUNT_BATCH_ROWS = 256


@dataclass(frozen=True)
class Vocabulary:
    """The term buckets used as model features. A larger scale means weaker regularization of a term's weights."""

    buckets: np.ndarray
    scales: np.ndarray

    def positions(self, buckets: np.ndarray) -> np.ndarray:
        """Return the vocabulary index of each bucket, or -1 if it is out of vocabulary."""
        return pc.index_in(buckets, pa.array(self.buckets)).fill_null(-1).to_numpy()

    def inputs(self, counts: SparseRows, word_counts: np.ndarray) -> SparseRows:
        """Build the model features: the scaled square root of each in-vocabulary term's relative frequency."""
        positions = self.positions(counts.buckets)
        in_vocab = positions >= 0
        vocab_counts = SparseRows(
            lengths_to_offsets(in_vocab)[counts.offsets],
            positions[in_vocab].astype(np.intp),
            counts.amounts[in_vocab],
        )
        frequencies = vocab_counts.amounts / vocab_counts.per_entry(
            word_counts + PADDING_WORDS
        )
        return SparseRows(
            vocab_counts.offsets,
            vocab_counts.buckets,
            np.sqrt(frequencies) * self.scales[vocab_counts.buckets],
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity model. Its size is about 100 KB by default, plus about 50 bytes per interacting term."""

    vocabulary: Vocabulary
    machine: FactorizationMachine

    def scores(self, texts: Texts) -> np.ndarray:
        """Return the probability that each text is toxic."""
        words, buckets = _extract_terms(texts)
        counts = _count_buckets(
            words,
            buckets,
            self.vocabulary.positions(buckets.ravel()).reshape(buckets.shape) >= 0,
        )
        return self.machine.probabilities(self.vocabulary.inputs(counts, words.counts))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    bound: SampleLimits = SAMPLE_BOUND,
    num_terms: int = 2048,
    rank: int = 4,
    penalty: float = 0.001,
) -> ToxicityModel:
    """Fit a model on the documents in ``labels`` (a key, and 1 for toxic or 0), sampling up to ``bound`` per class.

    The model has ``rank`` factors for each of the ``num_terms`` most individually predictive terms, and for every
    sampled term, however rare, in a significant interaction. See ``draw_sample`` for how irregular labels are handled.
    If either class is missing, every text scores the smoothed fraction of toxic labels, or 0.5 if there are no labels.
    """
    sample = draw_sample(docs, labels, _term_counts, SPARSE_FIELDS, bound, key, text)
    batches = sample.features.to_batches(COUNT_BATCH_ROWS) or [
        pa.RecordBatch.from_pylist([], sample.features.schema)
    ]
    sparse_batches = list(map(SparseRows.from_arrow, batches))
    return _fit_model(
        sparse_batches, sample.labels, sample.weights, num_terms, rank, penalty
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text: str = "text", score: str = "toxicity"
) -> DataFrame:
    """Add or replace the ``score`` column with the probability that the whole text is toxic.

    Null or empty texts, and those with no in-vocabulary terms, are scored from the intercept alone. Identical texts
    get identical scores. All rows are preserved, so empty input gives empty output.
    """
    return with_text_fields(
        docs, lambda texts: {score: model.scores(texts)}, {score: "double"}, named(text)
    )


def _extract_terms(texts: Texts) -> tuple[Runs, np.ndarray]:
    """Tokenize the texts and return the words, plus one row of term buckets per distinct word."""
    words = Runs(texts, ~texts.among(SEPARATORS))
    lowercased = pc.utf8_lower(words.distinct)
    max_stem_length = len(HASH_MULTIPLIERS)
    word_hashes = digests(
        lowercased.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    )
    prefixes = Texts(
        pc.utf8_rpad(
            pc.utf8_slice_codeunits(lowercased, 0, max_stem_length), max_stem_length
        )
    )
    code_points = np.frombuffer(
        prefixes.data.decode().encode("utf-32-le"), "<u4"
    ).reshape(-1, max_stem_length)
    stem_hashes = np.cumsum(code_points * HASH_MULTIPLIERS, axis=1)[:, STEM_LENGTHS - 1]
    return words, (
        np.column_stack([word_hashes, stem_hashes]) >> (64 - BUCKET_BITS)
    ).astype(np.int32)


def _count_buckets(words: Runs, buckets: np.ndarray, mask: np.ndarray) -> SparseRows:
    """Count the occurrences per document of the ``buckets`` selected by ``mask``."""
    word_idx, term_idx = np.nonzero(mask[words.codes])
    selected_buckets = buckets[words.codes[word_idx], term_idx]
    return SparseRows.summed(
        words.rows[word_idx],
        selected_buckets,
        np.ones(len(selected_buckets)),
        len(words.counts),
    )


def _term_counts(texts: Texts) -> dict[str, pa.Array]:
    words, buckets = _extract_terms(texts)
    return _count_buckets(words, buckets, np.ones(buckets.shape, bool)).to_arrow()


def _count_document_frequencies(
    batches: Sequence[SparseRows], labels: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the sorted buckets, their total and toxic document frequencies, and signatures of their document sets."""
    buckets = np.sort(
        pc.unique(pa.chunked_array([batch.buckets for batch in batches])).to_numpy()
    )
    doc_values = np.array(
        [
            np.ones(len(labels)),
            labels,
            np.random.default_rng(0).integers(1 << 36, size=len(labels)),
        ]
    )
    return buckets, *_sum_by_bucket(batches, buckets, doc_values)


def _sum_by_bucket(
    batches: Sequence[SparseRows], buckets: np.ndarray, doc_values: np.ndarray
) -> np.ndarray:
    """Sum each row of ``doc_values`` over the documents containing each bucket.

    ``buckets`` must be sorted and include every bucket in ``batches``.
    """
    sums = np.zeros((len(doc_values), len(buckets)))
    for batch, start in zip(
        batches, lengths_to_offsets(list(map(len, batches))), strict=False
    ):
        encoded = pa.array(batch.buckets).dictionary_encode()
        positions = np.searchsorted(buckets, encoded.dictionary.to_numpy())
        for total, values in zip(
            sums, doc_values[:, start : start + len(batch)], strict=True
        ):
            total[positions] += np.bincount(
                encoded.indices.to_numpy(), batch.per_entry(values)
            )
    return sums


def _fit_model(
    batches: Sequence[SparseRows],
    labels: np.ndarray,
    weights: np.ndarray,
    num_terms: int,
    rank: int,
    penalty: float,
) -> ToxicityModel:
    """Fit the main effects of the top terms, test the residuals for interactions, then refit with both."""
    buckets, doc_freqs, toxic_doc_freqs, signatures = _count_document_frequencies(
        batches, labels
    )
    g_statistics, scales = _evidence_and_scales(doc_freqs, toxic_doc_freqs)
    top_terms = np.sort(np.argsort(-g_statistics, stable=True)[:num_terms])

    def fit(
        interacting_terms: np.ndarray, num_factors: int
    ) -> tuple[ToxicityModel, np.ndarray]:
        selected_terms = np.union1d(top_terms, interacting_terms)
        vocabulary = Vocabulary(buckets[selected_terms], scales[selected_terms])
        features = SparseRows.stacked(
            [
                vocabulary.inputs(
                    batch,
                    reduce_segments(batch.amounts, batch.offsets) / TERMS_PER_WORD,
                )
                for batch in batches
            ]
        )
        factor_penalties = penalty * np.where(
            np.isin(selected_terms, interacting_terms), 1, UNPAIRED_FACTOR_PENALTY
        )
        machine = fit_factorization(
            features, labels, weights, num_factors, penalty, factor_penalties
        )
        # Residuals sum to 0 only with the training weights; otherwise any co-occurring terms would look significant.
        return ToxicityModel(vocabulary, machine), weights * (
            labels - machine.probabilities(features)
        )

    _, residuals = fit(np.empty(0, int), 0)
    # Terms in exactly the same documents, such as a word and its stems, share a signature and are tested only once.
    distinct_terms = np.unique(signatures, return_index=True)[1]
    upper_bounds = _pair_score_upper_bounds(batches, buckets, doc_freqs, residuals)
    significant = distinct_terms[
        _has_significant_interaction(
            batches, buckets[distinct_terms], upper_bounds[distinct_terms], residuals
        )
    ]
    interacting_terms = np.flatnonzero(np.isin(signatures, signatures[significant]))
    scales[interacting_terms] = np.maximum(scales[interacting_terms], PAIRED_SCALE)
    return fit(interacting_terms, rank)[0]


def _evidence_and_scales(
    doc_freqs: np.ndarray, toxic_doc_freqs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each term's G statistic and feature scale (shrunken log-odds) from its per-class document frequencies."""
    observed = np.array([doc_freqs - toxic_doc_freqs, toxic_doc_freqs])
    class_priors = (observed.sum(axis=1, keepdims=True) + 1) / (observed.sum() + 2)
    g_statistics = 2 * (
        observed * np.log(np.maximum(observed, 1) / (doc_freqs * class_priors))
    ).sum(axis=0)
    lift = np.log(observed / class_priors + 2)
    return g_statistics, np.maximum(
        np.abs(lift[1] - lift[0]) * g_statistics / (g_statistics + SHRINKAGE_MIDPOINT),
        MIN_SCALE,
    )


def _pair_score_upper_bounds(
    batches: Sequence[SparseRows],
    buckets: np.ndarray,
    doc_freqs: np.ndarray,
    residuals: np.ndarray,
) -> np.ndarray:
    """Return each term's upper bound on the ``_has_significant_interaction`` statistic over all its pairs.

    The centred term times the residuals has positive and negative entries. The other centred term spans a range of 1
    around 0, so the score is at most the larger of those two totals, and its square is divided by at least 1.
    """
    residuals_by_sign = np.maximum([residuals, -residuals], 0)
    present_sums = _sum_by_bucket(batches, buckets, residuals_by_sign)
    doc_fractions = doc_freqs / max(len(residuals), 1)
    absent_sums = residuals_by_sign.sum(axis=1, keepdims=True) - present_sums
    return ((1 - doc_fractions) * present_sums + doc_fractions * absent_sums[::-1]).max(
        axis=0
    ) ** 2


def _significance_threshold(upper_bounds: np.ndarray) -> float:
    """Return the critical value for the pair statistic, corrected for multiple testing.

    Among ``n`` pairs with no interaction, the statistic rarely exceeds ``2 ln n``. Pairs that cannot reach the
    threshold cannot be false positives either, so they are excluded from ``n`` (Tarone, 1990).
    """
    thresholds = 2 * np.log(np.arange(len(upper_bounds) + 1) ** 2 + 1)
    testable_counts = len(upper_bounds) - np.searchsorted(
        np.sort(upper_bounds), thresholds, "right"
    )
    return thresholds[np.argmax(testable_counts <= np.arange(len(thresholds)))]


def _has_significant_interaction(
    batches: Sequence[SparseRows],
    buckets: np.ndarray,
    upper_bounds: np.ndarray,
    residuals: np.ndarray,
) -> np.ndarray:
    """Return a mask of the ``buckets`` that interact significantly with at least one of the others.

    Runs a score test of the product of two centred terms against the document ``residuals``. The result is the same
    as testing all pairs: a pair is pruned only when ``upper_bounds`` proves that it cannot be significant.
    """
    threshold = _significance_threshold(upper_bounds)
    is_significant = np.zeros(len(buckets), bool)
    candidates = np.flatnonzero(upper_bounds > threshold)
    if len(candidates) > 1:
        doc_terms = [
            np.flatnonzero(term_mask)
            for batch in batches
            for term_mask in batch.holds(buckets[candidates])
        ]
        for term, statistics in enumerate(_pair_statistics(doc_terms, residuals)):
            if len(interacting_terms := candidates[term + 1 :][statistics > threshold]):
                is_significant[candidates[term]] = is_significant[interacting_terms] = (
                    True
                )
    return is_significant


def _pair_statistics(
    doc_terms: Sequence[np.ndarray], residuals: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield each term's test statistics against all later terms, given each document's sorted term indices.

    The score sums the residuals times two centred terms, and its variance sums the squares of those products. A
    centred term, like its square, is a base value plus a delta in the documents containing it, so only co-occurring
    terms need to be visited.
    """
    term_ids = np.concatenate(doc_terms)
    doc_ids = np.repeat(
        np.arange(len(doc_terms), dtype=np.int32), list(map(len, doc_terms))
    )
    doc_freqs = np.bincount(term_ids)
    powers = np.array([[1], [2]])
    residual_powers = residuals**powers
    bases = (-doc_freqs / len(doc_terms)) ** powers
    deltas = (1 - doc_freqs / len(doc_terms)) ** powers - bases
    term_sums = np.array(
        [np.bincount(term_ids, values[doc_ids]) for values in residual_powers]
    )
    centred_sums = deltas * term_sums + bases * residual_powers.sum(
        axis=1, keepdims=True
    )
    remaining_terms = list(doc_terms)
    for term, postings in enumerate(
        np.split(doc_ids[np.argsort(term_ids, stable=True)], np.cumsum(doc_freqs)[:-1])
    ):
        pair_sums = np.zeros_like(term_sums)
        later_terms = slice(term + 1, None)
        for doc_id in postings.tolist():
            cooccurring_terms = remaining_terms[doc_id] = remaining_terms[doc_id][1:]
            np.add.at(pair_sums[0], cooccurring_terms, residual_powers[0, doc_id])
            np.add.at(pair_sums[1], cooccurring_terms, residual_powers[1, doc_id])
        present_sums = (
            deltas[:, later_terms] * pair_sums[:, later_terms]
            + bases[:, later_terms] * term_sums[:, [term]]
        )
        scores, variances = (
            deltas[:, [term]] * present_sums
            + bases[:, [term]] * centred_sums[:, later_terms]
        )
        yield scores**2 / (variances + 1)
