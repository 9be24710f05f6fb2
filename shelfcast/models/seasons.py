"""K-means segmentation of brands by seasonal sales profile.

Spark's built-in k-means uses random initial centroids that depend on partitioning. This version
initializes by the quarter of the peak month, as a planner would, and each iteration can only improve
on that. Shares are summed as decimals, so the segments are deterministic.
"""

from collections import defaultdict
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.session import checkpoint, create_small_df
from shelfcast.sources.namespaces import Namespace

SEGMENTS = 5
# Fitting stops when at most this fraction of brands would be reassigned.
CONVERGENCE_THRESHOLD = 0.015
SHARE_COLUMNS = [f"share_{month}" for month in range(1, 13)]
CENTROID_SCHEMA = {
    "segment": "bigint",
    "brands": "bigint",
    "month_shares": "array<double>",
}


class Cluster(NamedTuple):
    """A cluster's brand count and centroid."""

    brands: int
    centre: np.ndarray


def segment_brands(namespace: Namespace, sales: DataFrame) -> DataFrame:
    """Fit the segments, write their centroids to ``season_centres``, and return each brand's segment.

    Each iteration is one aggregation over the brand profiles that collects five centroids to the driver.
    """
    profiles = checkpoint(season_profiles(sales))
    peak_clusters, _ = _compute_clusters(profiles, F.col("peak_month"))
    segment = _initial_segments(peak_clusters)
    clusters, _ = _compute_clusters(profiles, segment)
    while clusters:
        new_segment = _nearest_centroid(clusters)
        new_clusters, num_reassigned = _compute_clusters(
            profiles, new_segment, before=segment
        )
        if num_reassigned <= CONVERGENCE_THRESHOLD * sum(
            cluster.brands for cluster in clusters.values()
        ):
            break
        segment, clusters = new_segment, new_clusters
    centroids = [
        (label, cluster.brands, cluster.centre.tolist())
        for label, cluster in clusters.items()
    ]
    namespace.table("season_centres", CENTROID_SCHEMA).replace(
        create_small_df(namespace.spark, CENTROID_SCHEMA, centroids)
    )
    return profiles.select(
        "id_marca", "peak_month", "peak_share", segment.cast("bigint").alias("segment")
    )


def season_profiles(sales: DataFrame) -> DataFrame:
    """Compute each brand's share of units per calendar month and its peak month, using positive quantities only."""
    monthly_totals = (
        sales.filter(
            "id_marca IS NOT NULL AND data_venda IS NOT NULL AND qtd_venda > 0"
        )
        .groupBy("id_marca", F.month("data_venda").alias("month"))
        .agg(F.sum("qtd_venda").alias("sold"))
    )
    shares = (
        F.expr(f"sum(if(month = {month}, sold, 0)) / sum(sold) AS share_{month}")
        for month in range(1, 13)
    )
    return (
        monthly_totals.groupBy("id_marca")
        .agg(*shares)
        .withColumn("peak_share", F.greatest(*SHARE_COLUMNS))
        .withColumn(
            "peak_month", F.array_position(F.array(*SHARE_COLUMNS), F.col("peak_share"))
        )
    )


def _compute_clusters(
    profiles: DataFrame, label: Column, before: Column | None = None
) -> tuple[dict[int, Cluster], int]:
    """Return the clusters defined by ``label`` and the number of brands whose label differs from ``before``."""
    cluster_rows = (
        profiles.withColumns(
            {"label": label, "before": label if before is None else before}
        )
        .groupBy("label")
        .agg(
            F.count("*").alias("brands"),
            F.expr("count_if(label <> before) AS moved"),
            F.expr(
                "array("
                + ", ".join(
                    f"avg(CAST({name} AS decimal(18, 17)))" for name in SHARE_COLUMNS
                )
                + ") AS centre"
            ),
        )
        .collect()
    )
    clusters = {
        row.label: Cluster(row.brands, np.array(row.centre, float))
        for row in sorted(cluster_rows)
    }
    return clusters, sum(row.moved for row in cluster_rows)


def _initial_segments(peak_clusters: dict[int, Cluster]) -> Column:
    """Assign segments by the peak month's quarter; the peak month that fits its quarter worst gets the fifth segment."""
    quarters = defaultdict(list)
    for month, cluster in peak_clusters.items():
        quarters[(month - 1) // 3].append(cluster)

    def weighted_squared_distance(month: int) -> float:
        sizes, centroids = zip(*quarters[(month - 1) // 3], strict=True)
        return peak_clusters[month].brands * np.sum(
            (peak_clusters[month].centre - np.average(centroids, axis=0, weights=sizes))
            ** 2
        )

    return F.expr(
        f"if(peak_month = {max(peak_clusters, key=weighted_squared_distance, default=0)}, {SEGMENTS - 1}, (peak_month - 1) div 3)"
    )


def _nearest_centroid(clusters: dict[int, Cluster]) -> Column:
    """Return the label of the centroid nearest to each profile, breaking ties by the smallest label."""

    def squared_distance(centroid: np.ndarray) -> str:
        diffs = (
            f"({name} - {value}D)"
            for name, value in zip(SHARE_COLUMNS, centroid, strict=True)
        )
        return " + ".join(f"{diff} * {diff}" for diff in diffs)

    candidates = (
        f"({squared_distance(centroid)} AS distance, {label} AS label)"
        for label, (_, centroid) in clusters.items()
    )
    return F.expr(f"array_min(array({', '.join(candidates)})).label")
