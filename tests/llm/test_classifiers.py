"""Tests for the three trained classifiers on held-out texts and for training data sampling. All toxic text is synthetic."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from shelfcast.llm import toxicity
from shelfcast.llm.learning.boosting import BoostingSettings, fit_forest
from shelfcast.llm.learning.descent import sigmoid
from shelfcast.llm.learning.factorization import FactorizationMachine
from shelfcast.llm.learning.logistic import platt_scaling
from shelfcast.llm.learning.samples import SampleLimits, draw_sample
from shelfcast.llm.learning.sparse import SparseRows
from shelfcast.llm.quality_classifier import fit_quality_trees, score_quality
from shelfcast.llm.quality_rules import apply_quality_rules, fit_ngram_quality
from shelfcast.llm.texts import Texts
from shelfcast.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.corpora import (
    LABEL_SCHEMA,
    TEXT_SCHEMA,
    create_df,
    make_quality_dataset,
    collect_by_doc_id,
    create_text_df,
    prose,
    make_text_with_words,
)

SCORERS = {
    "toxicity": (fit_toxicity, score_toxicity),
    "quality": (fit_quality_trees, score_quality),
    "probability": (fit_ngram_quality, apply_quality_rules),
}


def create_labelled_dfs(spark, texts, labels):
    return create_text_df(spark, texts), create_df(
        spark, LABEL_SCHEMA, enumerate(labels)
    )


def accuracy(scores, labels):
    return np.mean((np.array(scores) >= 0.5) == np.array(labels))


def draw_text_sample(docs, labels, limits):
    return draw_sample(
        docs, labels, lambda texts: {"seen": texts.strings}, {"seen": "string"}, limits
    )


@pytest.mark.parametrize("column", ["quality", "probability"])
def test_quality_classifiers_generalize_to_held_out_texts(spark, column):
    fit, score = SCORERS[column]
    model = fit(*create_labelled_dfs(spark, *make_quality_dataset(300)))
    texts, labels = make_quality_dataset(200, first_seed=1000)
    assert (
        accuracy(
            collect_by_doc_id(score(create_text_df(spark, texts), model), column),
            labels,
        )
        >= 0.99
    )


def test_learns_term_interactions_that_linear_model_cannot(spark):
    """Labels follow an XOR pattern: one insult is toxic only when aimed at people, the other only when aimed at pests."""

    def make_examples(seeds):
        pairs = [
            (random.Random(seed).randrange(2), random.Random(-seed - 0.5).randrange(2))
            for seed in seeds
        ]
        words = [
            (["vermin", "tame"][a], ["villagers", "rats"][b]) * 2 for a, b in pairs
        ]
        texts = [
            make_text_with_words(seed, *extra)
            for seed, extra in zip(seeds, words, strict=True)
        ]
        return texts, [int(a == b) for a, b in pairs]

    docs, labels = create_labelled_dfs(spark, *make_examples(range(2000)))
    texts, test_labels = make_examples(range(5000, 5300))
    fm_scores, linear_scores = (
        fit_toxicity(docs, labels, rank=rank).scores(Texts(pa.array(texts)))
        for rank in (4, 0)
    )
    assert (
        accuracy(fm_scores, test_labels) >= 0.95
        and accuracy(linear_scores, test_labels) <= 0.8
    )


def test_finds_interactions_among_hundreds_of_frequent_noise_terms(spark):
    def make_example(seed):
        rng = random.Random(seed)
        insult = rng.randrange(2)
        target = rng.randrange(2)
        filler = [f"w{number}" for number in rng.sample(range(200), 150)]
        return " ".join(
            [*filler, ["vermin", "tame"][insult], ["villagers", "rats"][target]]
        ), int(insult == target)

    model = fit_toxicity(
        *create_labelled_dfs(spark, *zip(*map(make_example, range(600)), strict=True))
    )
    texts, test_labels = zip(*map(make_example, range(5000, 5300)), strict=True)
    assert accuracy(model.scores(Texts(pa.array(texts))), test_labels) >= 0.95


def test_finds_rare_interactions_among_thousands_of_noise_terms(spark):
    """Each interacting term occurs in 3% of texts and has no signal alone; each of 5,200 noise terms occurs in about 5%."""

    # The toxic examples are synthetic.
    def make_example(seed, is_pair):
        filler = [
            f"w{number}" for number in random.Random(seed).sample(range(5200), 260)
        ]
        insult, target = divmod(seed % 4, 2)
        pair = [["vermin", "tame"][insult], ["villagers", "rats"][target]]
        return " ".join(
            filler + (pair if is_pair else ["wretch"] * (insult == target))
        ), int(insult == target)

    model = fit_toxicity(
        *create_labelled_dfs(
            spark,
            *zip(
                *(make_example(seed, seed < 240) for seed in range(4000)), strict=True
            ),
        )
    )
    texts, test_labels = zip(
        *(make_example(seed, True) for seed in range(5000, 5300)), strict=True
    )
    assert accuracy(model.scores(Texts(pa.array(texts))), test_labels) >= 0.95


@pytest.mark.parametrize("seed", range(5))
def test_sparse_interaction_statistics_match_dense_reference(seed):
    rng = np.random.default_rng(seed)
    buckets = np.arange(150)
    presence = rng.random((2000, 150)) < np.geomspace(0.002, 0.95, 150)
    centred = presence - presence.mean(axis=0)
    signal = centred[:, 80] * centred[:, 135] - centred[:, 110] * centred[:, 120]
    residuals = signal + rng.normal(0.01, 0.1, 2000)
    statistics = ((centred.T * residuals) @ centred) ** 2 / (
        (centred.T * residuals) ** 2 @ centred**2 + 1
    )
    np.fill_diagonal(statistics, 0)
    actual = toxicity._pair_statistics(list(map(np.flatnonzero, presence)), residuals)
    assert np.concatenate(list(actual)) == pytest.approx(
        statistics[np.triu_indices(150, 1)]
    )

    batches = [
        SparseRows.summed(*np.nonzero(half), np.ones(half.sum()), len(half))
        for half in np.split(presence, 2)
    ]
    upper_bounds = toxicity._pair_score_upper_bounds(
        batches, buckets, presence.sum(axis=0), residuals
    )
    max_scores = statistics.max(axis=0)
    threshold = toxicity._significance_threshold(upper_bounds)
    assert (
        (max_scores <= upper_bounds).all()
        and (max_scores > threshold).any()
        and (upper_bounds <= threshold).any()
    )
    assert (
        toxicity._has_significant_interaction(
            batches, buckets, upper_bounds, residuals
        ).tolist()
        == (max_scores > threshold).tolist()
    )


def test_class_downsampling_does_not_create_spurious_topic_interactions(spark):
    # The toxic examples are synthetic, and every eleventh label is flipped to add label noise.
    def make_text(seed):
        topic_words = [
            f"{'ab'[seed % 2]}{number}"
            for number in random.Random(seed).sample(range(100), 80)
        ]
        return " ".join(topic_words + ["wretch"] * (seed % 9 == 0))

    labels = [int((seed % 9 == 0) != (seed % 11 == 0)) for seed in range(4000)]
    model = fit_toxicity(
        *create_labelled_dfs(spark, list(map(make_text, range(4000))), labels),
        bound=SampleLimits(700, 10**6),
    )
    test_seeds = range(5000, 5300)
    assert (
        accuracy(
            model.scores(Texts(pa.array(map(make_text, test_seeds)))),
            [seed % 9 == 0 for seed in test_seeds],
        )
        >= 0.99
    )


def test_detects_toxicity_regardless_of_case_inflection_and_position(spark):
    texts = [
        make_text_with_words(seed, *["wretch", "wretches"] * (seed % 5 == 0))
        for seed in range(500)
    ]
    model = fit_toxicity(
        *create_labelled_dfs(spark, texts, [int(seed % 5 == 0) for seed in range(500)])
    )
    toxic_texts = [
        make_text_with_words(900, "WRETCHED!", "Wretch,"),
        prose(901, 3000) + " wretch" * 200,
    ]
    test_texts = [*toxic_texts, prose(902), prose(903, 3000), ""]
    assert (model.scores(Texts(pa.array(test_texts))) >= 0.5).tolist() == [
        True,
        True,
        False,
        False,
        False,
    ]


def test_detects_single_insult_when_trained_on_co_occurring_insults(spark):
    insults = [
        "wretch",
        "knave",
        "dullard",
        "scoundrel",
        "lout",
        "nitwit",
        "rogue",
        "buffoon",
    ]
    texts = [
        make_text_with_words(
            seed, *random.Random(seed).sample(insults, 3 * (seed % 5 == 0))
        )
        for seed in range(600)
    ]
    model = fit_toxicity(
        *create_labelled_dfs(spark, texts, [int(seed % 5 == 0) for seed in range(600)])
    )
    assert (
        model.scores(
            Texts(
                pa.array(
                    [make_text_with_words(900, *[insult] * 6) for insult in insults]
                )
            )
        ).min()
        >= 0.5
    )


@pytest.mark.parametrize("column", SCORERS)
@pytest.mark.parametrize("labels, expected", [([], 0.5), ([1, 1, 1, None], 0.875)])
def test_falls_back_to_smoothed_prior_when_a_class_is_missing(
    spark, column, labels, expected
):
    fit, score = SCORERS[column]
    docs, labels = create_labelled_dfs(spark, [prose(1), None, "", "x"], labels)
    assert collect_by_doc_id(score(docs, fit(docs, labels)), column) == pytest.approx(
        [expected] * 4
    )


@pytest.mark.parametrize("column", SCORERS)
def test_fits_on_null_and_empty_texts(spark, column):
    fit, score = SCORERS[column]
    docs, labels = create_labelled_dfs(spark, [None, ""], [0, 1])
    assert collect_by_doc_id(score(docs, fit(docs, labels)), column) == pytest.approx(
        [0.5, 0.5]
    )


def test_sample_drops_invalid_labels_and_deduplicates_keys(spark):
    docs = create_df(
        spark,
        TEXT_SCHEMA,
        [
            (1, "b"),
            (1, "a"),
            (2, None),
            (3, "both"),
            (4, "null"),
            (5, "7"),
            (None, "keyless"),
        ],
    )
    labels = create_df(
        spark,
        LABEL_SCHEMA,
        [(1, 1), (1, 1), (2, 0), (3, 0), (3, 1), (4, None), (5, 7), (6, 1), (None, 1)],
    )
    sample = draw_text_sample(
        docs.selectExpr("*", "9 AS label", "9 AS key"), labels, SampleLimits(10, 100)
    )
    assert sorted(
        zip(sample.features["seen"].to_pylist(), sample.labels, strict=True)
    ) == [("", 0), ("a", 1)]


@pytest.mark.parametrize(
    "bound",
    [SampleLimits(rows=20, text_bytes=10**6), SampleLimits(rows=30, text_bytes=82)],
)
def test_sample_is_bounded_deterministic_and_weighted_by_class_frequency(spark, bound):
    docs, labels = create_labelled_dfs(
        spark,
        [f"{key:04}" for key in range(400)],
        [int(key % 10 == 0) for key in range(400)],
    )
    sample = draw_text_sample(docs, labels, bound)
    assert sorted(sample.labels) == [0] * 20 + [1] * 20
    assert np.average(sample.labels, weights=sample.weights) == pytest.approx(0.1)
    assert (
        draw_text_sample(docs.repartition(5), labels.repartition(3), bound).features
        == sample.features
    )


def test_factorization_machine_sums_all_pairwise_interactions():
    rng = np.random.default_rng(1)
    model = FactorizationMachine(0.3, rng.normal(size=5), rng.normal(size=(3, 5)))
    x = rng.random(5)
    interactions = sum(
        model.factors[:, i] @ model.factors[:, j] * x[i] * x[j]
        for i, j in combinations(range(5), 2)
    )
    actual = model.probabilities(SparseRows(np.array([0, 0, 5, 5]), np.arange(5), x))
    assert actual == pytest.approx(
        sigmoid(0.3 + np.array([0, model.weights @ x + interactions, 0]))
    )


def test_sparse_rows_return_presence_mask_for_requested_buckets():
    rows = SparseRows(np.array([0, 2, 2, 4]), np.array([3, 9, 1, 7]), np.ones(4))
    assert rows.holds(np.array([3, 5, 7])).astype(int).tolist() == [
        [1, 0, 0],
        [0, 0, 0],
        [0, 0, 1],
    ]


def test_platt_scaling_corrects_overconfidence():
    rng = np.random.default_rng(2)
    true_logits = rng.normal(size=20_000)
    labels = (rng.random(len(true_logits)) < sigmoid(true_logits)).astype(float)
    assert platt_scaling(
        5 * true_logits + 2, labels, np.ones(len(true_logits))
    ) == pytest.approx([0.2, -0.4], abs=0.04)


def test_boosted_trees_learn_nonlinear_boundary_and_match_recursive_traversal():
    rows = np.random.default_rng(3).normal(size=(3000, 3)).round(2)
    labels = (rows[:, 0] ** 2 + rows[:, 1] ** 2 < 1).astype(float)
    forest = fit_forest(rows[:2500], labels[:2500], np.ones(2500), BoostingSettings())
    assert accuracy(forest.probabilities(rows[2500:]), labels[2500:]) >= 0.97

    def get_leaf_value(tree, row, node=0):
        if node >= forest.features.shape[1]:
            return forest.leaves[tree, node - forest.features.shape[1]]
        exceeds_threshold = (
            row[forest.features[tree, node]] > forest.thresholds[tree, node]
        )
        return get_leaf_value(tree, row, 2 * node + (2 if exceeds_threshold else 1))

    expected_logits = [
        forest.intercept
        + sum(get_leaf_value(tree, row) for tree in range(len(forest.leaves)))
        for row in rows[:30]
    ]
    assert forest.probabilities(rows[:30]) == pytest.approx(
        sigmoid(np.array(expected_logits))
    )
