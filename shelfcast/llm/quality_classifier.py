"""Quality scoring with gradient-boosted trees over text statistics, such as symbol and repetition ratios.

The features are vocabulary-independent, so a model generalizes to languages and topics outside its training data.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfcast.llm.columns import named, with_text_fields
from shelfcast.llm.learning.boosting import BoostingSettings, Forest, fit_forest
from shelfcast.llm.learning.samples import SampleLimits, draw_sample
from shelfcast.llm.text_statistics import profile
from shelfcast.llm.texts import Texts

STATISTIC_FIELDS = dict.fromkeys(profile(Texts(pa.array([""]))), "double")
SAMPLE_LIMITS = SampleLimits(rows=5000, text_bytes=256 * 1024 * 1024)


def fit_quality_trees(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    bound: SampleLimits = SAMPLE_LIMITS,
    settings: BoostingSettings = BoostingSettings(),
) -> Forest:
    """Train a quality classifier on labelled documents, sampling up to ``bound`` per class.

    ``labels`` holds a key and a label (1 for high quality, otherwise 0). See ``draw_sample`` for how invalid labels
    are handled. Model size depends only on ``settings`` and is 30 KB by default. If either class is missing, the
    model predicts the smoothed positive rate for every text, or 0.5 if there are no labels.
    """
    sample = draw_sample(docs, labels, profile, STATISTIC_FIELDS, bound, key, text)
    features = np.column_stack(
        [column.to_numpy() for column in sample.features.columns]
    )
    return fit_forest(features, sample.labels, sample.weights, settings)


def score_quality(
    docs: DataFrame, model: Forest, text: str = "text", score: str = "quality"
) -> DataFrame:
    """Add or overwrite the ``score`` column with the probability that the full text is high quality.

    Null or empty text is scored with all features set to 0, and identical texts get identical scores. No rows are
    dropped, and empty input produces empty output. Does not shuffle.
    """

    def score_batch(texts: Texts) -> dict[str, np.ndarray]:
        return {
            score: model.probabilities(np.column_stack(list(profile(texts).values())))
        }

    return with_text_fields(docs, score_batch, {score: "double"}, named(text))
