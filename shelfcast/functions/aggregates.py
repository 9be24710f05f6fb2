"""Aggregates with constant-size state per group, so partial aggregation reduces the data before the shuffle."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def units() -> Column:
    """Sum ``qtd_venda`` over the group, returning null if all quantities are null."""
    return F.expr("sum(qtd_venda) AS qtd_venda")


def sale_rows() -> Column:
    """Count the rows in the group as ``sale_rows``."""
    return F.expr("count(*) AS sale_rows")


def sum_or_zero(column: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return F.coalesce(F.sum(column), F.lit(0))


def value_with_max_weight(value_col: str, weight_col: str) -> Column:
    """Return the non-null value with the highest weight, breaking ties by the smallest value."""
    candidate = F.struct(
        F.bitwise_not(weight_col).alias("descending_weight"), value_col
    )
    return F.min(F.when(F.isnotnull(value_col), candidate))[value_col]
