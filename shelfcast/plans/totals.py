"""Maintain the four totals tables by upserting new totals or rebuilding them together."""

from collections.abc import Iterable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from shelfcast.operators.merge import MergeRule, merge_into, merge_outcomes
from shelfcast.operators.partitions import in_partitions, affected_partitions
from shelfcast.operators.rollups import (
    IS_REJECTED,
    ROLLUPS,
    Rollup,
    group_sales,
    rejected_groups,
    get_rollups_by_name,
    union_rollups,
)
from shelfcast.session import checkpoint, checkpoint_with_metrics, run_concurrently
from shelfcast.sources.namespaces import Namespace
from shelfcast.sources.tables import StagedWrite, MissingTableError, Table

# A merge updates only the quantity, so labels keep their originally inserted values.
ID_MERGE_RULE = MergeRule(on=["id"], update=["qtd_venda"])


class TotalsMismatchError(RuntimeError):
    """Raised when the totals tables do not sum to the same grand total."""


class ProcedureCall(NamedTuple):
    """The result of a merge into one totals table. ``status`` is 'merged', 'refused' or 'replaced'."""

    rollup_name: str
    status: str
    source_groups: int
    rejected_groups: int
    updated_rows: int
    inserted_rows: int
    stored_rows: int


class SalesAggregates:
    """The checkpointed output of ``group_sales``, with group counts collected in the same pass."""

    def __init__(self, groups: DataFrame):
        self.groups, self._counts = checkpoint_with_metrics(
            groups.drop("sale_rows"),
            **{rollup.name: f"count_if({rollup.owns_row})" for rollup in ROLLUPS},
            **{
                f"{rollup.name}_rejected": f"count_if({rollup.owns_row} AND {IS_REJECTED})"
                for rollup in ROLLUPS
            },
        )

    def group_count(self, rollup: Rollup) -> int:
        """Return the number of groups in the rollup, including rejected ones."""
        return self._counts[rollup.name]

    def rejected_count(self, rollup: Rollup) -> int:
        """Return the number of groups in the rollup whose concatenated id is not a valid bigint."""
        return self._counts[f"{rollup.name}_rejected"]


class TotalsTables:
    """Manages a namespace's totals tables, named ``<rollup>_totals`` unless overridden in ``table_names``.

    Each table has two reports: ``<table>_rejected_groups`` lists groups whose concatenated id is not a valid
    bigint, and ``<table>_refused_ids`` lists the conflicting ids that blocked its last merge. With ``by_year``,
    monthly tables are partitioned by sale year and a merge reads and writes only the years in its source.
    """

    def __init__(
        self,
        namespace: Namespace,
        table_names: Mapping[str, str] | None = None,
        by_year: bool = False,
    ):
        self.spark = namespace.spark
        self.namespace = namespace
        self.table_names = {
            rollup.name: f"{rollup.name}_totals" for rollup in ROLLUPS
        } | dict(table_names or {})
        self.by_year = by_year

    def table(self, rollup: Rollup) -> Table:
        """Return the rollup's table, creating it if it does not exist."""
        partition_by = ["ano_venda"] if self.by_year and rollup.by_month else []
        return self.namespace.table(
            self.table_names[rollup.name], rollup.columns, partition_by
        )

    def stacked(self) -> DataFrame:
        """Return the union of all four stored tables, tagged with ``rollup_name``."""
        return union_rollups(
            {
                rollup: self.namespace.read(self.table_names[rollup.name])
                for rollup in ROLLUPS
            }
        )

    def call(
        self, procedure_names: Iterable[str], sales_table: str
    ) -> list[ProcedureCall]:
        """Merge the named rollups from a sales table or view in the Spark catalog."""
        rollups = get_rollups_by_name(procedure_names)
        if not self.spark.catalog.tableExists(sales_table):
            raise MissingTableError(f"the sales table {sales_table} does not exist")
        return self.merge(self.spark.table(sales_table), rollups)

    def merge(
        self, sales: DataFrame, rollups: Sequence[Rollup] = ROLLUPS
    ) -> list[ProcedureCall]:
        """Upsert the totals of ``sales``. Totals are overwritten, not incremented, so each group needs its full history.

        The sales are scanned once and the tables are merged concurrently. A refused merge leaves its table
        unchanged and does not stop the others.
        """
        return self.merge_fresh(SalesAggregates(group_sales(sales, rollups)), rollups)

    def merge_fresh(
        self, aggregates: SalesAggregates, rollups: Sequence[Rollup]
    ) -> list[ProcedureCall]:
        """Upsert precomputed ``aggregates``, with the same semantics as ``merge``."""
        return run_concurrently(
            self.spark,
            *(partial(self._merge, rollup, aggregates) for rollup in rollups),
        )

    def merge_holding_conflicts(self, sales: DataFrame, rollup: Rollup) -> DataFrame:
        """Upsert unambiguous totals and quarantine conflicts in ``<table>_held_rows`` instead of refusing the merge.

        Returns the stored and quarantined rows with their ``outcome``.
        """
        table = self.table(rollup)
        aggregates = SalesAggregates(group_sales(sales, [rollup]))
        outcomes = checkpoint(
            merge_outcomes(
                table.read(), rollup.table_rows(aggregates.groups), ID_MERGE_RULE
            )
        )
        run_concurrently(
            self.spark,
            lambda: table.replace(outcomes.filter("outcome <> 'held'").drop("outcome")),
            lambda: self._report(
                rollup, "held_rows", outcomes.filter("outcome = 'held'").drop("outcome")
            ),
            lambda: self._report_rejected(rollup, aggregates),
        )
        return outcomes

    def rebuild(self, sales: DataFrame) -> None:
        """Rebuild all four tables from one scan of ``sales``, publishing only if their grand totals match."""
        aggregates = SalesAggregates(group_sales(sales))
        staged_writes = run_concurrently(
            self.spark,
            *(partial(self._draft, rollup, aggregates) for rollup in ROLLUPS),
        )
        staged_rows = union_rollups(
            {
                rollup: staged.read()
                for rollup, staged in zip(ROLLUPS, staged_writes, strict=True)
            }
        )
        require_equal_grand_totals(
            staged_rows.unionByName(
                aggregates.groups.filter(IS_REJECTED).drop("id_text")
            )
        )
        run_concurrently(self.spark, *(staged.publish for staged in staged_writes))

    def replace_fresh(
        self, aggregates: SalesAggregates, rollups: Sequence[Rollup], batch_id: int
    ) -> list[ProcedureCall]:
        """Overwrite each table with ``aggregates`` unless it has already committed this batch.

        Unlike a merge, this also removes stale rows.
        """

        def overwrite_table(rollup: Rollup) -> ProcedureCall:
            table = self.table(rollup)
            group_count = aggregates.group_count(rollup)
            rejected_count = aggregates.rejected_count(rollup)
            written_count = 0
            if not table.has_batch(batch_id):
                self._report_rejected(rollup, aggregates)
                table.replace(rollup.table_rows(aggregates.groups), batch_id)
                written_count = group_count - rejected_count
            return ProcedureCall(
                rollup.name,
                "replaced",
                group_count,
                rejected_count,
                0,
                written_count,
                group_count - rejected_count,
            )

        return run_concurrently(
            self.spark, *(partial(overwrite_table, rollup) for rollup in rollups)
        )

    def _merge(self, rollup: Rollup, aggregates: SalesAggregates) -> ProcedureCall:
        table = self.table(rollup)
        result, _ = run_concurrently(
            self.spark,
            lambda: merge_into(
                table, rollup.table_rows(aggregates.groups), ID_MERGE_RULE
            ),
            lambda: self._report_rejected(
                rollup, aggregates, keep_other_years=bool(table.partition_by)
            ),
        )
        self._report(
            rollup, "refused_ids", result.conflicts, known_empty=not result.refused
        )
        merged_rows = result.updated_rows + result.inserted_rows + result.kept_rows
        return ProcedureCall(
            rollup_name=rollup.name,
            status=result.status,
            source_groups=aggregates.group_count(rollup),
            rejected_groups=aggregates.rejected_count(rollup),
            updated_rows=result.updated_rows,
            inserted_rows=result.inserted_rows,
            stored_rows=table.read().count() if table.partition_by else merged_rows,
        )

    def _draft(self, rollup: Rollup, aggregates: SalesAggregates) -> StagedWrite:
        self._report_rejected(rollup, aggregates)
        return self.table(rollup).draft(rollup.table_rows(aggregates.groups))

    def _report_rejected(
        self,
        rollup: Rollup,
        aggregates: SalesAggregates,
        keep_other_years: bool = False,
    ) -> None:
        report_name = f"{self.table_names[rollup.name]}_rejected_groups"
        rejected = rejected_groups(aggregates.groups).filter(rollup.owns_row)
        if keep_other_years and self.namespace.has(report_name):
            years = affected_partitions(
                aggregates.groups.filter(rollup.owns_row), "ano_venda"
            )
            unaffected_rows = self.namespace.read(report_name).filter(
                ~in_partitions("ano_venda", years)
            )
            self.namespace.report(report_name, unaffected_rows.union(rejected))
        else:
            self.namespace.report(
                report_name,
                rejected,
                known_empty=aggregates.rejected_count(rollup) == 0,
            )

    def _report(
        self,
        rollup: Rollup,
        suffix: str,
        report_df: DataFrame,
        known_empty: bool = False,
    ) -> None:
        self.namespace.report(
            f"{self.table_names[rollup.name]}_{suffix}", report_df, known_empty
        )


def require_equal_grand_totals(rollup_rows: DataFrame) -> None:
    """Raise ``TotalsMismatchError`` unless all four rollups sum to the same total quantity."""
    sum_exprs = (
        f"sum(qtd_venda) FILTER (WHERE {rollup.owns_row}) AS {rollup.name}"
        for rollup in ROLLUPS
    )
    grand_totals = rollup_rows.selectExpr(*sum_exprs).first()
    if len(set(grand_totals)) > 1:
        raise TotalsMismatchError(f"grand totals differ: {grand_totals.asDict()}")
