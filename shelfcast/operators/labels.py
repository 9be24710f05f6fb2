"""Reduce shuffle size by encoding each id's most frequent label, which nearly all its rows share, as null."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.aggregates import value_with_max_weight
from shelfcast.session import checkpoint

# These limits cap the broadcast at about 20 MB regardless of id cardinality. All other labels are left unencoded.
MOST_IDS = 100_000
MAX_LABEL_BYTES = 100


class MostFrequentLabels:
    """A lookup of the most frequent ``label`` for each of the most frequent ids in the ``key`` column."""

    def __init__(self, rows: DataFrame, key: str, label: str):
        self.key, self.label = key, label
        self.lookup = checkpoint(
            rows.filter(F.isnotnull(key) & (F.octet_length(label) <= MAX_LABEL_BYTES))
            .groupBy(key, label)
            .count()
            .groupBy(key)
            .agg(
                value_with_max_weight(label, "count").alias("_usual"),
                F.max("count").alias("count"),
            )
            .orderBy(F.desc("count"), key)
            .limit(MOST_IDS)
            .drop("count")
        )

    def swap(self, rows: DataFrame) -> DataFrame:
        """Replace each id's most frequent label with null, and null with that label.

        Rows are equal after the swap if and only if they were equal before it. Swapping twice restores the input.
        """
        swapped = F.when(F.isnull(self.label), F.col("_usual")).otherwise(
            F.nullif(self.label, "_usual")
        )
        joined = rows.join(F.broadcast(self.lookup), self.key, "left")
        return joined.withColumn(self.label, swapped).select(*rows.columns)
