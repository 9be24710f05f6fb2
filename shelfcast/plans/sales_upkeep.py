"""Compact and deduplicate the sales table built by blind appends."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.aggregates import sale_rows, units
from shelfcast.functions.periods import PERIOD_COLUMNS, sale_period
from shelfcast.operators.grouping import group_in_pieces
from shelfcast.operators.keyed import SizedLookup, latest_per_key
from shelfcast.operators.labels import MostFrequentLabels
from shelfcast.schemas import SALES_FACT_SCHEMA
from shelfcast.session import run_concurrently, session_settings, get_setting_bytes
from shelfcast.sources.namespaces import Namespace
from shelfcast.sources.tables import Table

SALES_BY_MONTH_SCHEMA = {
    **SALES_FACT_SCHEMA,
    "ano_venda": "bigint",
    "mes_venda": "bigint",
}
OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
TASK_BYTES_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
MAX_OPEN_PARTITIONS = 16


class LossyRewriteError(RuntimeError):
    """Raised when a rewritten table's row count or total units differ from its input."""


def compact_sales(
    namespace: Namespace, sales: DataFrame, table_name: str = "sales_by_month"
) -> Table:
    """Rewrite ``sales`` partitioned by sale year and month, with few files per partition.

    The new files replace the existing ones only if their row count and total units match the input.
    """
    table = namespace.table(
        table_name, SALES_BY_MONTH_SCHEMA, partition_by=PERIOD_COLUMNS
    )
    swap_labels = _build_label_shuffle_transform(sales)
    with session_settings(namespace.spark, _compaction_settings(namespace.spark)):
        staged, expected = run_concurrently(
            namespace.spark,
            lambda: table.draft(
                swap_labels(
                    table.clustered(
                        swap_labels(sales.select(*SALES_FACT_SCHEMA, *sale_period()))
                    )
                )
            ),
            sales.agg(sale_rows(), units()).first,
        )
    actual = staged.read().agg(sale_rows(), units()).first()
    if actual != expected:
        raise LossyRewriteError(
            f"wrote {actual.asDict()} from an input of {expected.asDict()}"
        )
    staged.publish()
    return table


def _build_label_shuffle_transform(
    sales: DataFrame,
) -> Callable[[DataFrame], DataFrame]:
    """Build a transform that strips the most frequent brand and line labels before a shuffle and restores them after."""
    brand_labels = MostFrequentLabels(sales, "id_marca", "marca")
    line_labels = MostFrequentLabels(sales, "id_linha", "linha")
    return lambda df: brand_labels.swap(line_labels.swap(df))


def _compaction_settings(spark: SparkSession) -> dict[str, int]:
    """Return settings that let a task write partitions concurrently, falling back to a sort at ``MAX_OPEN_PARTITIONS``.

    Spark sizes tasks by shuffle bytes, which exclude the stripped labels. Halving the advisory partition size
    leaves room for the restored labels in the fallback sort.
    """
    return {
        OPEN_FILES_SETTING: MAX_OPEN_PARTITIONS,
        TASK_BYTES_SETTING: (get_setting_bytes(spark, TASK_BYTES_SETTING) + 1) // 2,
    }


def summarize_month_partitions(compacted: Table) -> DataFrame:
    """Return the row count, load count, units and latest load time for each month partition of the compacted table."""
    load_count = F.expr("count(DISTINCT load_id)")
    last_loaded_at = F.max("loaded_at")
    by_month = compacted.read().groupBy(*PERIOD_COLUMNS)
    return by_month.agg(
        sale_rows(),
        load_count.alias("load_count"),
        units(),
        last_loaded_at.alias("last_loaded_at"),
    )


def drop_superseded_loads(sales: DataFrame) -> DataFrame:
    """Keep only the rows from each file's latest load. A renamed copy counts as a separate file and is kept."""
    loads = sales.groupBy("source_file", "load_id").agg(
        F.max("loaded_at").alias("loaded_at")
    )
    latest_loads = SizedLookup(
        latest_per_key(loads, ["source_file"], ["loaded_at", "load_id"]).drop(
            "loaded_at"
        )
    )
    return latest_loads.join_onto(sales, ["source_file", "load_id"], "left_semi")


def distinct_sales(sales: DataFrame) -> DataFrame:
    """Deduplicate ``sales`` on all columns, using null-safe equality and exact label matching.

    Rows are shuffled without their most frequent labels and clustered by product line and day for better compression.
    """
    swap_labels = _build_label_shuffle_transform(sales)
    cluster_columns = ["id_linha", "data_venda"]
    other_columns = [name for name in sales.columns if name not in cluster_columns]
    return swap_labels(
        group_in_pieces(swap_labels(sales), cluster_columns, other_columns, sale_rows())
    ).select(*sales.columns)


def compare_months(old_rows: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Return the row count and units for each sale month before and after a rewrite."""
    old_df, new_df = (
        df.select(*sale_period(), "qtd_venda", F.lit(is_old).alias("is_old"))
        for df, is_old in ((old_rows, True), (new_rows, False))
    )
    return (
        old_df.union(new_df)
        .groupBy(*PERIOD_COLUMNS)
        .agg(
            F.expr("count_if(is_old) AS rows_before"),
            F.expr("count_if(NOT is_old) AS rows_after"),
            F.expr("sum(qtd_venda) FILTER (WHERE is_old) AS qtd_before"),
            F.expr("sum(qtd_venda) FILTER (WHERE NOT is_old) AS qtd_after"),
        )
    )
