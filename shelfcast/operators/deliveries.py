"""Reconcile each delivery's expected workbooks with those that have landed. Paths must match exactly."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.keyed import lookup_join


def expected_paths(expected: DataFrame) -> DataFrame:
    """Return one row per delivery and path, deduplicating paths listed under several names."""
    return expected.select("delivery_id", "object_path").distinct()


def path_arrivals(uploads: DataFrame) -> DataFrame:
    """Return one row per landed path, with its ``uploads`` count and earliest ``landed_at``."""
    return uploads.groupBy("object_path").agg(
        F.count("*").alias("uploads"), F.min("landed_at").alias("landed_at")
    )


def delivery_status(expected: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Return one row per delivery. ``ready_at`` is when its last path arrived, or null if any path is missing."""
    paths = lookup_join(expected_paths(expected), arrivals, ["object_path"], "left")
    return paths.groupBy("delivery_id").agg(
        F.expr("count(*) AS expected_paths"),
        F.expr("count(landed_at) AS landed_paths"),
        F.expr("min(landed_at) AS first_arrival_at"),
        F.expr("if(count(landed_at) = count(*), max(landed_at), NULL) AS ready_at"),
    )
