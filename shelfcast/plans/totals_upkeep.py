"""Maintenance operations for totals tables: merge dry runs, repairs and per-year refreshes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.aggregates import value_with_max_weight, units
from shelfcast.functions.periods import sale_year, sold_in_years
from shelfcast.operators.partitions import affected_partitions
from shelfcast.operators.rollups import BRAND_MONTH, Rollup, group_sales
from shelfcast.plans.totals import ProcedureCall, TotalsTables
from shelfcast.sources.tables import Table

YEARLY_TOTALS_SCHEMA = {
    name: sql_type for name, sql_type in BRAND_MONTH.columns.items() if name != "id"
}


def preview_merge(target: DataFrame, source: DataFrame) -> DataFrame:
    """Return the action that merging ``source`` into the ``target`` totals would take for each non-null id.

    The ``action`` is 'insert', 'stale' (the id no longer has any sales), 'conflict' (the merge would be
    refused), 'same' or 'update'.
    """
    target_rows = target.selectExpr("id", "qtd_venda", "true AS is_stored")
    combined = target_rows.union(source.selectExpr("id", "qtd_venda", "false")).filter(
        "id IS NOT NULL"
    )
    stats_by_id = combined.groupBy("id").agg(
        F.expr("count_if(is_stored) AS stored_rows"),
        F.expr("count_if(NOT is_stored) AS source_groups"),
        F.expr("max(qtd_venda) FILTER (WHERE is_stored) AS old_qtd"),
        F.expr("sum(qtd_venda) FILTER (WHERE NOT is_stored) AS new_qtd"),
        F.expr("min(qtd_venda) FILTER (WHERE is_stored) AS least_old_qtd"),
        F.expr("count_if(is_stored AND qtd_venda IS NULL) AS blank_rows"),
    )
    action = """CASE
        WHEN stored_rows = 0 THEN 'insert'
        WHEN source_groups = 0 THEN 'stale'
        WHEN source_groups > 1 THEN 'conflict'
        WHEN new_qtd IS NULL AND blank_rows = stored_rows THEN 'same'
        WHEN blank_rows = 0 AND least_old_qtd = new_qtd AND old_qtd = new_qtd THEN 'same'
        ELSE 'update'
    END AS action"""
    return stats_by_id.selectExpr(
        "id", action, "stored_rows", "source_groups", "old_qtd", "new_qtd"
    )


def sync_brand_month(table: Table, sales: DataFrame) -> DataFrame:
    """Overwrite the table with exactly one row per brand and month with sales, using its most frequent label.

    Merges never delete rows or update labels, so stale, duplicate and null-id rows would otherwise accumulate.
    Returns the added and removed rows, with their counts in ``copies``.
    """
    label_totals = group_sales(sales, [BRAND_MONTH]).filter("id IS NOT NULL")
    new_rows = label_totals.groupBy("id", "id_marca", "mes_venda", "ano_venda").agg(
        value_with_max_weight("marca", "sale_rows").alias("marca"), units()
    )
    old_rows = table.read()
    table.replace(new_rows)
    deltas = (
        table.read()
        .withColumn("gain", F.lit(1))
        .unionByName(old_rows.withColumn("gain", F.lit(-1)))
    )
    return (
        deltas.groupBy(*table.columns)
        .agg(F.sum("gain").alias("gain"))
        .filter("gain <> 0")
        .selectExpr(
            "if(gain > 0, 'add', 'remove') AS change_type",
            *table.columns,
            "abs(gain) AS copies"
        )
    )


def compute_yearly_totals(sales: DataFrame) -> DataFrame:
    """Sum units by brand, label and month, omitting the concatenated id."""
    return group_sales(sales, [BRAND_MONTH]).select(*YEARLY_TOTALS_SCHEMA)


def refresh_affected_years(
    table: Table, sales: DataFrame, new_sales: DataFrame
) -> list[int | None]:
    """Recompute the years present in ``new_sales`` from the full ``sales`` history, and return those years.

    The table must be partitioned by ``ano_venda``; other partitions are left untouched. Whole years are
    recomputed rather than incremented, so the refresh is idempotent and cannot double-count rows.
    """
    years = affected_partitions(new_sales.select(sale_year()), "ano_venda")
    if years:
        table.replace_partitions(
            compute_yearly_totals(sales.filter(sold_in_years(years)))
        )
    return years


def merge_affected_years(
    totals: TotalsTables,
    rollups: Sequence[Rollup],
    sales: DataFrame,
    new_sales: DataFrame,
) -> list[ProcedureCall]:
    """Recompute totals from ``sales`` for the years present in ``new_sales`` and merge them into the monthly tables."""
    if not all(rollup.by_month for rollup in rollups):
        raise ValueError("totals over all time cannot be merged from single years")
    years = affected_partitions(new_sales.select(sale_year()), "ano_venda")
    return totals.merge(sales.filter(sold_in_years(years)), rollups)
