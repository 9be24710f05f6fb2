"""Skew-tolerant joins and per-key deduplication."""

from collections.abc import Callable, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DateType,
    NumericType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from shelfcast.session import (
    checkpoint_with_metrics,
    get_shuffle_partitions,
    unique_name,
)

MAX_BROADCAST_BYTES = 64 * 1024 * 1024
# Keys are counted in this many hash buckets per task. Each salt of a hot bucket gets about an eighth of a task's rows.
BUCKETS_PER_TASK = 32
SALTS_PER_TASK = 8
FIXED_WIDTH_TYPES = (NumericType, DateType, TimestampType, TimestampNTZType)


def lookup_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows``, which may be heavily skewed, to ``lookup``, which has few rows per join key.

    The join is null-safe. Spark broadcasts the lookup if it is small enough; otherwise adaptive query
    execution (AQE) splits skewed partitions across tasks. AQE skips this when an aggregate before or
    after the join shares the join's partitioning, which is the usual case here. A null-safe condition
    is partitioned differently from the plain keys, so the skew join optimization still applies.
    """
    aliases = {name: f"_lookup_{name}" for name in on}
    condition = F.expr(
        " AND ".join(f"`{name}` <=> `{alias}`" for name, alias in aliases.items())
    )
    renamed = lookup.withColumnsRenamed(aliases)
    if how in ("left_semi", "left_anti"):
        # Select only the keys: Catalyst pushes these joins down and fails if they reach another lookup column's source.
        return rows.join(renamed.select(*aliases.values()), condition, how)
    return rows.join(renamed, condition, how).drop(*aliases.values())


def salted_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a ``lookup_join``, salting hot keys to spread their rows across tasks however well they compress.

    A first pass counts rows in a fixed number of hash buckets. Buckets with over half an average task's rows
    are salted, and their lookup rows are replicated for each salt. The salt is derived from a row's numeric,
    date and timestamp columns and its input partition, so it is deterministic across task retries.
    """
    task_count = get_shuffle_partitions(rows.sparkSession)
    join_keys = (
        F.col(f"`{field.name}`").cast(field.dataType)
        for field in rows.select(*on).schema
    )
    bucket = F.pmod(F.xxhash64(*join_keys), F.lit(task_count * BUCKETS_PER_TASK))
    counts = dict(rows.groupBy(bucket).count().collect())
    total = sum(counts.values())
    salts_per_hot_bucket = {
        key: count * task_count * SALTS_PER_TASK // total
        for key, count in counts.items()
        if 2 * count * task_count > total
    }
    if not salts_per_hot_bucket:
        return lookup_join(rows, lookup, on, how)
    salt_count = F.coalesce(
        F.expr(
            f"map({', '.join(f'{n}L' for n in chain(*salts_per_hot_bucket.items()))})"
        )[bucket],
        F.lit(1),
    )
    fixed_width_columns = (
        rows[index]
        for index, field in enumerate(rows.schema)
        if isinstance(field.dataType, FIXED_WIDTH_TYPES)
    )
    salt = unique_name("salt")
    salted_rows = rows.withColumn(
        salt,
        F.pmod(
            F.pmod(F.xxhash64(bucket, *fixed_width_columns), salt_count)
            + F.spark_partition_id(),
            salt_count,
        ),
    )
    replicated_lookup = lookup.withColumn(
        salt, F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    return lookup_join(salted_rows, replicated_lookup, [*on, salt], how).drop(salt)


class SizedLookup:
    """A lookup table that is checkpointed and sized up front to choose a join strategy.

    Without this, Spark only learns that an aggregate is small after it has also shuffled the large side.
    Supports scalar columns and numeric arrays. Additional ``metrics`` are computed in the same pass.
    """

    def __init__(self, lookup: DataFrame, **metrics: str):
        size_sql = (
            f"coalesce(sum(8L + {' + '.join(map(_field_size_sql, lookup.schema))}), 0)"
        )
        self.rows, self.metrics = checkpoint_with_metrics(
            lookup, size_in_bytes=size_sql, **metrics
        )

    def join_onto(
        self, rows: DataFrame, on: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Use a broadcast join if the lookup fits in ``MAX_BROADCAST_BYTES``, otherwise a ``salted_join``."""
        if self.metrics["size_in_bytes"] <= MAX_BROADCAST_BYTES:
            return lookup_join(rows, F.broadcast(self.rows), on, how)
        return salted_join(rows, self.rows.hint("merge"), on, how)


def _field_size_sql(field: StructField) -> str:
    """Return a SQL expression estimating the size in bytes of ``field`` in a broadcast row."""
    if isinstance(field.dataType, ArrayType):
        return f"24L + 8L * coalesce(array_size(`{field.name}`), 0)"
    if field.dataType.typeName() in ("string", "binary"):
        return f"16L + coalesce(octet_length(`{field.name}`), 0)"
    return "8L"


def latest_per_key(rows: DataFrame, per: Sequence[str], by: Sequence[str]) -> DataFrame:
    """Return the last row for each ``per`` key, ordered by the ``by`` columns."""
    return _select_row_per_key(F.max_by, rows, per, by)


def earliest(rows: DataFrame, per: Sequence[str], by: Sequence[str]) -> DataFrame:
    """Return the first row for each ``per`` key, ordered by the ``by`` columns."""
    return _select_row_per_key(F.min_by, rows, per, by)


def _select_row_per_key(
    agg_fn: Callable[..., Column],
    rows: DataFrame,
    per: Sequence[str],
    by: Sequence[str],
) -> DataFrame:
    """Select one row per key with an aggregate instead of a window, so each task shuffles at most one row per key."""
    value_columns = [name for name in rows.columns if name not in per]
    selected = rows.groupBy(*per).agg(
        agg_fn(F.struct(*value_columns), F.struct(*by)).alias("_picked")
    )
    return selected.select(
        *(name if name in per else f"_picked.{name}" for name in rows.columns)
    )
