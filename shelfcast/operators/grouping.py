"""High-cardinality aggregation that keeps per-task memory bounded as the input grows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# At about 150 bytes per group, a task's hash table uses 30 to 75 MB.
ROWS_PER_TASK = 200_000
MAX_ROWS_PER_TASK = 500_000
SPLITS_PER_TASK = 32


def group_in_pieces(
    rows: DataFrame, per: Sequence[str], by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Compute ``rows.groupBy(*per, *by).agg(*aggregates)`` for data where most groups have a single row.

    By default, Spark holds all groups of a scan task before the shuffle, and a fixed fraction of all groups after it.
    This function derives the task count from the row count and repartitions before aggregating. Rows with the same
    ``per`` key are co-located, except for hot keys, which are salted with a hash of the grouping columns.
    """
    key = F.xxhash64(*per)
    row_count, hot_keys = _count_rows_and_find_hot_keys(rows, key)
    task_count = _choose_task_count(rows.sparkSession, row_count)
    if not hot_keys:
        return rows.repartition(task_count, *per).groupBy(*per, *by).agg(*aggregates)

    is_hot_key = key.isin(hot_keys)
    salt = F.pmod(F.xxhash64(*per, *by), task_count * SPLITS_PER_TASK)
    # A salt that is still hot is dominated by one group, which benefits from partial aggregation before the shuffle.
    _, hot_salts = _count_rows_and_find_hot_keys(rows.filter(is_hot_key), salt)
    is_hot_salt = is_hot_key & salt.isin(hot_salts)
    salted_rows = rows.withColumn("_piece", F.when(is_hot_key, salt))
    balanced_groups, hot_groups = (
        subset.groupBy(*per, "_piece", *by).agg(*aggregates).drop("_piece")
        for subset in (
            salted_rows.filter(~is_hot_salt).repartition(task_count, *per, "_piece"),
            salted_rows.filter(is_hot_salt),
        )
    )
    return balanced_groups.union(hot_groups)


def _count_rows_and_find_hot_keys(
    rows: DataFrame, key: Column
) -> tuple[int, list[int]]:
    """Return the row count and the ``key`` values with more than a quarter of ``ROWS_PER_TASK`` rows."""
    hot_keys_agg = F.collect_list(
        F.when(F.col("count") > ROWS_PER_TASK // 4, F.col("key"))
    )
    row_count, hot_keys = (
        rows.groupBy(key.alias("key")).count().agg(F.sum("count"), hot_keys_agg).first()
    )
    return row_count or 0, hot_keys


def _choose_task_count(spark: SparkSession, row_count: int) -> int:
    """Choose a task count that targets ``ROWS_PER_TASK`` rows per task.

    Spark buffers shuffled rows above the bypass merge threshold, so tasks grow to ``MAX_ROWS_PER_TASK``
    rows before the count exceeds it.
    """
    bypass_threshold = int(
        spark.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200")
    )
    return max(
        min(1 + row_count // ROWS_PER_TASK, bypass_threshold),
        1 + row_count // MAX_ROWS_PER_TASK,
    )
