"""Incremental totals over a ``sales_fact`` stream. Each batch is aggregated once, without rescanning past sales."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.aggregates import sum_or_zero
from shelfcast.functions.periods import sale_year
from shelfcast.operators.rollups import (
    BRAND_MONTH,
    REJECTED_SCHEMA,
    ROLLUPS,
    add_up,
    group_sales,
    rejected_groups,
    union_rollups,
)
from shelfcast.plans.totals import SalesAggregates
from shelfcast.schemas import SALES_FACT_SCHEMA
from shelfcast.session import cached, run_concurrently
from shelfcast.sources.namespaces import Namespace
from shelfcast.streaming.jobs import StreamJob, fold_into

DAILY_MEASURES = ["timely_rows", "late_rows", "timely_qtd", "late_qtd"]
DAILY_TOTALS_SCHEMA = {
    "data_venda": "date",
    **dict.fromkeys(["id_linha", *DAILY_MEASURES, "ano_venda"], "bigint"),
}


class RollupStream(StreamJob):
    """Incrementally maintain the four rollup tables and ``rejected_groups`` so that they match a full rebuild.

    Rows are merged on all grouping columns rather than the concatenated id, so a null or colliding id neither
    duplicates a row nor fails the stream. The brand-month table, by far the largest, is partitioned by year.
    """

    name = "rollups"

    def __init__(self, namespace: Namespace):
        super().__init__(namespace)
        partition_columns = {BRAND_MONTH: ["ano_venda"]}
        self.tables = {
            rollup: namespace.table(
                f"{rollup.name}_totals",
                rollup.columns,
                partition_columns.get(rollup, ()),
            )
            for rollup in ROLLUPS
        }
        self.rejected = namespace.table("rejected_groups", REJECTED_SCHEMA)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_aggregates = SalesAggregates(group_sales(batch_df))
        increments = {
            table: rollup.table_rows(batch_aggregates.groups)
            for rollup, table in self.tables.items()
        }
        if any(map(batch_aggregates.rejected_count, ROLLUPS)):
            increments[self.rejected] = rejected_groups(batch_aggregates.groups)
        merge_tasks = (
            partial(fold_into, table, df, add_up, batch_id)
            for table, df in increments.items()
        )
        run_concurrently(self.spark, *merge_tasks)

    def stacked(self) -> DataFrame:
        """Return the union of all four rollup tables, labeled by ``rollup_name``."""
        return union_rollups(
            {rollup: table.read() for rollup, table in self.tables.items()}
        )


class DailyTotalsStream(StreamJob):
    """Maintain row counts and units sold per sale date and product line, split into on-time and late rows.

    A row is late if it was loaded more than ``grace_days`` after its sale date. Lateness depends only on the row's
    own dates, so a mistyped future date cannot make other rows late. Each batch rewrites only the affected year
    partitions. Rows with a null sale date go to ``undated_sales``.
    """

    name = "daily_totals"

    def __init__(self, namespace: Namespace, grace_days: int = 7):
        super().__init__(namespace)
        self.grace_days = grace_days
        self.totals = namespace.table(
            "daily_totals", DAILY_TOTALS_SCHEMA, ["ano_venda"]
        )
        self.undated = namespace.append_table("undated_sales", SALES_FACT_SCHEMA)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(self._day_sums(batch_df)) as daily_totals_df:
            run_concurrently(
                self.spark,
                lambda: fold_into(
                    self.totals,
                    daily_totals_df,
                    partial(add_up, measures=DAILY_MEASURES),
                    batch_id,
                ),
                lambda: self.undated.append(
                    batch_df.filter("data_venda IS NULL"), batch_id
                ),
            )

    def days(self) -> DataFrame:
        """Return the stored totals, one row per sale date and product line."""
        return self.totals.read().drop("ano_venda")

    def _day_sums(self, sales_df: DataFrame) -> DataFrame:
        is_late = F.datediff(F.to_date("loaded_at"), "data_venda") > self.grace_days
        quantity = F.col("qtd_venda")
        return (
            sales_df.filter("data_venda IS NOT NULL")
            .groupBy("data_venda", "id_linha")
            .agg(
                F.count_if(~is_late).alias("timely_rows"),
                F.count_if(is_late).alias("late_rows"),
                sum_or_zero(F.when(~is_late, quantity)).alias("timely_qtd"),
                sum_or_zero(F.when(is_late, quantity)).alias("late_qtd"),
                sale_year(),
            )
        )
