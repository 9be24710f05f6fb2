"""Running sums and lag values for groups too large for a window, which would sort a group in one task.

The rows are range-partitioned into blocks of similar size, so a large group spans many blocks. One
window runs within each block; a second runs over per-block summaries to carry values between blocks.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.operators.keyed import lookup_join
from shelfcast.session import checkpoint


def running_sums(
    rows: DataFrame,
    per: Sequence[str],
    order: Sequence[Column | str],
    sums: Mapping[str, Column],
    totals: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add a per-group running sum, including the current row, for each expression in ``sums``.

    The expressions must be non-null, and ``order`` must have no ties within a group. ``totals`` maps extra
    output columns to the sum whose group total they hold. If ``per`` is empty, all rows form one group.
    """
    totals = totals or {}
    blocks = _assign_blocks(rows, per, order)
    group_window = Window.partitionBy(*per)
    preceding_window = group_window.orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    block_sums = blocks.groupBy(*per, "_block").agg(
        *(F.sum(value).alias(name) for name, value in sums.items())
    )
    carryover = block_sums.withColumns(
        {name: F.sum(name).over(preceding_window) for name in sums}
        | {
            name: F.sum(sum_name).over(group_window)
            for name, sum_name in totals.items()
        }
    )
    block_window = Window.partitionBy(*per, "_block")
    running_window = block_window.orderBy(*order).rowsBetween(
        Window.unboundedPreceding, 0
    )
    summed = _join_carryover(blocks, carryover, per).withColumns(
        {
            name: F.coalesce(name, F.lit(0)) + F.sum(value).over(running_window)
            for name, value in sums.items()
        }
        | {
            name: F.coalesce(name, F.sum(sums[sum_name]).over(block_window))
            for name, sum_name in totals.items()
        }
    )
    return summed.drop("_block")


def with_previous(
    rows: DataFrame,
    per: Sequence[str],
    order: Sequence[str],
    value_column: str,
    output_column: str,
) -> DataFrame:
    """Add the previous row's ``value_column`` as ``output_column``, or null for the first row of a group.

    ``value_column`` must not contain nulls.
    """
    blocks = _assign_blocks(rows, per, order)
    carryover = (
        blocks.groupBy(*per, "_block")
        .agg(F.max_by(value_column, F.struct(*order)).alias(output_column))
        .withColumn(
            output_column,
            F.lag(output_column).over(Window.partitionBy(*per).orderBy("_block")),
        )
    )
    lag_in_block = F.lag(value_column).over(
        Window.partitionBy(*per, "_block").orderBy(*order)
    )
    return (
        _join_carryover(blocks, carryover, per)
        .withColumn(output_column, F.coalesce(lag_in_block, output_column))
        .drop("_block")
    )


def _assign_blocks(
    rows: DataFrame, per: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Assign block ids by range partitioning. Bounds are sampled, so checkpoint to keep both reads consistent."""
    return checkpoint(
        rows.repartitionByRange(*per, *order).withColumn(
            "_block", F.spark_partition_id()
        )
    )


def _join_carryover(
    blocks: DataFrame, carryover: DataFrame, per: Sequence[str]
) -> DataFrame:
    """Join the carryover for groups that span blocks. Each block has at most two, so broadcasting is safe."""
    spanning_groups = carryover.withColumn(
        "_blocks", F.count("*").over(Window.partitionBy(*per))
    ).filter("_blocks > 1")
    return lookup_join(
        blocks, F.broadcast(spanning_groups.drop("_blocks")), [*per, "_block"], "left"
    )
