"""Partition pruning for incremental refreshes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.sources.tables import Table


def affected_partitions(new_rows: DataFrame, column: str) -> list[int | None]:
    """Return the distinct values in ``new_rows`` of a partition column, such as a year or a hash bucket."""
    return [value for (value,) in new_rows.select(column).distinct().collect()]


def in_partitions(column: str, values: list[int | None]) -> Column:
    """Return a filter for the partition ``values``. Unlike ``isin``, it can match the null partition."""
    matches_non_null = F.isnotnull(column) & F.col(column).isin(
        [value for value in values if value is not None]
    )
    return matches_non_null | F.isnull(column) if None in values else matches_non_null


def read_affected_partitions(table: Table, changes: DataFrame) -> DataFrame:
    """Read the partitions affected by ``changes``, or the whole table if it is unpartitioned."""
    if not table.partition_by:
        return table.read()
    (column,) = table.partition_by
    return table.read().filter(
        in_partitions(column, affected_partitions(changes, column))
    )
