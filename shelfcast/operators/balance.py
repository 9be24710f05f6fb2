"""Load balancing for parsing work, which costs far more than Spark estimates from the input size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.session import get_shuffle_partitions


def explode_balanced(
    df: DataFrame,
    id_column: str,
    array_column: str,
    element_column: str,
    chunk_size: int,
) -> DataFrame:
    """Explode ``array_column`` into ``element_column`` and its ``offset``; both are null for an empty array.

    Arrays are split into chunks and repartitioned, so a very long array is processed by many tasks.
    """
    other_columns = [name for name in df.columns if name != array_column]
    return (
        df.withColumn(
            "_start",
            F.expr(
                f"explode(sequence(0, greatest(size({array_column}) - 1, 0), {chunk_size}))"
            ),
        )
        .withColumn(
            array_column, F.expr(f"slice({array_column}, _start + 1, {chunk_size})")
        )
        .repartition(get_shuffle_partitions(df.sparkSession), id_column, "_start")
        .select(
            *other_columns,
            "_start",
            F.posexplode_outer(array_column).alias("_index", element_column),
        )
        .selectExpr(*other_columns, "_start + _index AS offset", element_column)
    )
