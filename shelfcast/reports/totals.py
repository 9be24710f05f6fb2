"""Aggregations of units sold by brand, product line and time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.aggregates import (
    value_with_max_weight,
    sale_rows,
    sum_or_zero,
    units,
)
from shelfcast.functions.nulls import all_not_null
from shelfcast.functions.periods import PERIOD_COLUMNS, period_level, sale_period
from shelfcast.operators.ordered import running_sums


def sales_subtotals(sales_df: DataFrame) -> DataFrame:
    """Compute row counts and units by month, by year and overall, with and without brand and line.

    ``by_brand``, ``by_line`` and ``period_level`` distinguish subtotals from groups with a null key.
    The twelve grouping sets expand the monthly pre-aggregate rather than the raw sales rows.
    """
    group_keys = ["id_marca", "id_linha", *PERIOD_COLUMNS]
    monthly_df = sales_df.groupBy("id_marca", "id_linha", *sale_period()).agg(
        sale_rows(), units()
    )
    grouping_sets = [
        [*brand_keys, *line_keys, *period_keys]
        for brand_keys in (["id_marca"], [])
        for line_keys in (["id_linha"], [])
        for period_keys in (PERIOD_COLUMNS, ["ano_venda"], [])
    ]
    subtotals_df = monthly_df.groupingSets(grouping_sets, *group_keys).agg(
        F.expr("grouping(id_marca) = 0 AS by_brand"),
        F.expr("grouping(id_linha) = 0 AS by_line"),
        period_level(),
        F.sum("sale_rows").alias("sale_rows"),
        units(),
    )
    return subtotals_df.select(
        "by_brand", "by_line", "period_level", *group_keys, "sale_rows", "qtd_venda"
    )


def top_lines_per_month(sales_df: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` best-selling lines per month, including ties, each with its top-selling brand."""
    valid_df = sales_df.filter(all_not_null("id_linha", "data_venda", "qtd_venda"))
    brand_totals_df = valid_df.groupBy(*sale_period(), "id_linha", "id_marca").agg(
        units()
    )
    line_totals_df = brand_totals_df.groupBy(*PERIOD_COLUMNS, "id_linha").agg(
        units(),
        value_with_max_weight("id_marca", "qtd_venda").alias("top_id_marca"),
        F.expr("max(qtd_venda) FILTER (WHERE id_marca IS NOT NULL) AS top_brand_qtd"),
    )
    return (
        line_totals_df.withColumn(
            "line_rank",
            F.rank().over(
                Window.partitionBy(*PERIOD_COLUMNS).orderBy(F.desc("qtd_venda"))
            ),
        )
        .filter(F.col("line_rank") <= top_n)
        .selectExpr(
            *PERIOD_COLUMNS,
            "id_linha",
            "bigint(line_rank) AS line_rank",
            "qtd_venda",
            "top_id_marca",
            "top_brand_qtd"
        )
    )


def line_brand_concentration(sales_df: DataFrame) -> DataFrame:
    """Rank line-brand pairs with positive units and compute their cumulative share to measure sales concentration."""
    valid_df = sales_df.filter(all_not_null("id_linha", "id_marca", "qtd_venda"))
    pair_totals_df = (
        valid_df.groupBy("id_linha", "id_marca").agg(units()).filter("qtd_venda > 0")
    )
    ranked_df = running_sums(
        pair_totals_df,
        per=[],
        order=[F.desc("qtd_venda"), "id_linha", "id_marca"],
        sums={"pair_rank": F.lit(1), "running_qtd": F.col("qtd_venda")},
        totals={"all_qtd": "running_qtd"},
    )
    return ranked_df.selectExpr(
        *pair_totals_df.columns,
        "pair_rank",
        "running_qtd",
        "running_qtd / all_qtd AS running_share"
    )


def late_sales_restatement(sales_df: DataFrame) -> DataFrame:
    """Track how monthly totals accumulated as data arrived, with one row per line, sale month and load month."""
    increments_df = (
        sales_df.filter(all_not_null("data_venda"))
        .groupBy(
            "id_linha",
            F.trunc("data_venda", "month").alias("sale_month"),
            F.trunc(F.to_date("loaded_at"), "month").alias("load_month"),
        )
        .agg(sum_or_zero("qtd_venda").alias("added_qtd"))
    )
    line_month_window = Window.partitionBy("id_linha", "sale_month")
    running_total = F.sum("added_qtd").over(line_month_window.orderBy("load_month"))
    final_total = F.sum("added_qtd").over(line_month_window)
    return increments_df.select(
        "id_linha",
        "sale_month",
        "load_month",
        F.expr(
            "12L * (year(load_month) - year(sale_month)) + month(load_month) - month(sale_month) AS months_late"
        ),
        "added_qtd",
        running_total.alias("known_qtd"),
        F.when(final_total > 0, running_total / final_total).alias("known_share"),
    )
