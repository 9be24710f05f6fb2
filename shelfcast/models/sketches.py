"""Approximate aggregations using mergeable sketches, whose size does not grow with the input."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.aggregates import sale_rows
from shelfcast.functions.nulls import all_not_null
from shelfcast.functions.periods import (
    PERIOD_COLUMNS,
    period_level,
    sale_period,
    sale_year,
)

BRAND_SKETCH_SCHEMA = {
    "id_linha": "bigint",
    "ano_venda": "bigint",
    "mes_venda": "bigint",
    "brands": "binary",
}
# 2**14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
HLL_PRECISION = 14
# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
# Number of tasks that merge partial frequent-items sketches before the final single-task merge.
MERGING_TASKS = 256


def brand_sketches(sales: DataFrame) -> DataFrame:
    """Build one HyperLogLog sketch of brand ids per product line and month."""
    valid_sales = sales.filter(all_not_null("id_linha", "id_marca", "data_venda"))
    return valid_sales.groupBy("id_linha", *sale_period()).agg(
        F.hll_sketch_agg("id_marca", HLL_PRECISION).alias("brands")
    )


def active_brands(sketches: DataFrame) -> DataFrame:
    """Estimate distinct brands per product line by month, year and all time, using only ``brand_sketches``."""
    grouping_sets = [
        ["id_linha", *PERIOD_COLUMNS],
        ["id_linha", "ano_venda"],
        ["id_linha"],
    ]
    return (
        sketches.groupingSets(grouping_sets, "id_linha", *PERIOD_COLUMNS)
        .agg(
            period_level(),
            F.hll_sketch_estimate(F.hll_union_agg("brands")).alias("active_brands"),
        )
        .select("id_linha", "period_level", *PERIOD_COLUMNS, "active_brands")
    )


def approx_quantity_quantiles(sales: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of sale quantity per product line and year."""
    quantiles = F.percentile_approx("qtd_venda", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        sales.filter(all_not_null("data_venda", "qtd_venda"))
        .groupBy("id_linha", sale_year())
        .agg(sale_rows(), quantiles.alias("found"))
        .selectExpr(
            "id_linha",
            "ano_venda",
            "sale_rows",
            "found[0] AS p50",
            "found[1] AS p90",
            "found[2] AS p99",
        )
    )


def approx_frequent_pairs(sales: DataFrame, min_support: float = 0.002) -> DataFrame:
    """Return every line-brand pair whose fraction of sale rows is at least ``min_support``, and none below half that.

    A frequent-items sketch with m counters has an error below 3.5 / m of the row count. It is sized to keep the
    error under a quarter of ``min_support``, and the reporting threshold is three quarters of ``min_support``.
    """
    num_counters = int(16 / min_support)
    max_pairs = int(2 / min_support)
    partial_sketches = (
        sales.filter(all_not_null("id_linha", "id_marca"))
        .selectExpr(
            "concat_ws(' ', id_linha, id_marca) AS pair",
            f"spark_partition_id() % {MERGING_TASKS} AS task",
        )
        .groupBy("task")
        .agg(
            F.expr(f"approx_top_k_accumulate(pair, {num_counters}) AS sketch"),
            sale_rows(),
        )
    )
    # Spark cannot combine zero sketches. Grouping by a constant makes empty input return no rows instead.
    merged_sketch = partial_sketches.groupBy(F.lit(True)).agg(
        F.expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
        F.sum("sale_rows").alias("all_rows"),
    )
    return (
        merged_sketch.selectExpr(
            "all_rows",
            f"inline(approx_top_k_estimate(sketch, {max_pairs})) AS (pair, estimated_rows)",
        )
        .filter(F.col("estimated_rows") >= F.col("all_rows") * (0.75 * min_support))
        .selectExpr(
            "bigint(split_part(pair, ' ', 1)) AS id_linha",
            "bigint(split_part(pair, ' ', 2)) AS id_marca",
            "estimated_rows",
        )
    )
