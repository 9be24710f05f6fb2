"""A bounded, repeatable sample of labelled texts, whose features are computed on the executors."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.columns import named, with_text_fields
from shelfcast.llm.texts import Texts
from shelfcast.schemas import Columns
from shelfcast.session import checkpoint, checkpoint_with_metrics


@dataclass(frozen=True)
class SampleLimits:
    """The most rows, and the most bytes of text, that a model learns from in each of its two classes."""

    rows: int
    text_bytes: int


@dataclass(frozen=True)
class Sample:
    """Features and labels in a fixed pseudo-random order. The ``weights``, of mean 1, restore the classes' shares."""

    features: pa.Table
    labels: np.ndarray
    weights: np.ndarray


def in_fold(key: Column, folds: int, fold: int) -> Column:
    """Whether the CRC-32 of ``key`` as text leaves the remainder ``fold``: a split that any tool can repeat."""
    return F.coalesce(F.crc32(key.cast("string")) % folds == fold, F.lit(False))


def draw_sample(
    docs: DataFrame,
    labels: DataFrame,
    features: Callable[[Texts], Mapping[str, Any]],
    fields: Columns,
    bound: SampleLimits,
    key: str = "doc_id",
    text: str = "text",
) -> Sample:
    """The ``features`` of the labelled documents with the smallest key hashes, up to ``bound`` in each class.

    ``labels`` has two columns: a key and 0 or 1. Null keys, null and other labels, keys with both labels and keys
    without a document are left out. A repeated key counts once, with the least of its texts.
    """
    texts = docs.select(
        named(key).alias("key"), F.coalesce(named(text), F.lit("")).alias("text")
    )
    known, populations = checkpoint_with_metrics(
        _join_consistent_labels(labels, texts),
        zeros="count_if(label = 0)",
        ones="count_if(label = 1)",
    )
    zeros, ones = (
        known.filter(F.col("label") == label).orderBy("draw", "key").limit(bound.rows)
        for label in (0, 1)
    )
    drawn = texts.join(F.broadcast(zeros.union(ones)), "key").filter(
        F.octet_length("text") <= bound.text_bytes
    )
    drawn = checkpoint(
        drawn.groupBy("key", "label", "draw").agg(F.min("text").alias("text"))
    )
    fitting = drawn.filter(_within_byte_limit(drawn, bound.text_bytes))
    table = (
        with_text_fields(fitting, features, fields, F.col("text"))
        .select("draw", "key", "label", *fields)
        .toArrow()
    )
    table = table.sort_by([("draw", "ascending"), ("key", "ascending")])
    classes = table["label"].to_numpy()
    weights = (
        np.array([populations["zeros"], populations["ones"]])[classes]
        / np.bincount(classes)[classes]
    )
    return Sample(
        table.select(list(fields)),
        classes.astype(float),
        weights * len(weights) / max(weights.sum(), 1),
    )


def _join_consistent_labels(labels: DataFrame, texts: DataFrame) -> DataFrame:
    """One row per key that has a text and just one label. An aggregate, since a key may repeat without limit."""
    marks = (
        labels.toDF("key", "label")
        .selectExpr("key", "try_cast(label AS int) AS label")
        .filter("label IN (0, 1)")
    )
    return (
        marks.unionByName(
            texts.selectExpr("key", "true AS has_text"), allowMissingColumns=True
        )
        .groupBy("key")
        .agg(
            F.min("label").alias("label"),
            F.expr("min(label) = max(label) AND any(has_text) AS usable"),
        )
        .filter("usable AND key IS NOT NULL")
        .selectExpr("key", "label", "xxhash64(key) AS draw")
    )


def _within_byte_limit(drawn: DataFrame, most: int) -> Column:
    """Whether a row is drawn before its class's texts exceed ``most`` bytes. The row bound limits what is collected."""
    rows = (
        drawn.select("label", "draw", F.octet_length("text").alias("size"))
        .toArrow()
        .sort_by("draw")
    )
    labels, draws, sizes = (column.to_numpy() for column in rows.columns)
    fits = F.lit(True)
    for label in (0, 1):
        beyond = draws[labels == label][
            np.cumsum(sizes[labels == label], dtype=np.int64) > most
        ]
        if len(beyond):
            fits &= (F.col("label") != label) | (F.col("draw") < int(beyond[0]))
    return fits
