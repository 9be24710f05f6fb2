"""End-to-end sales job: append the expected workbooks once they have landed, then merge the four totals tables."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators.deliveries import (
    delivery_status,
    expected_paths,
    path_arrivals,
)
from shelfcast.operators.keyed import lookup_join
from shelfcast.operators.rollups import (
    GROUPS_SCHEMA,
    ROLLUPS,
    add_up,
    group_sales,
    get_rollups_by_name,
)
from shelfcast.plans.sales_loads import SalesLoads
from shelfcast.plans.totals import SalesAggregates, ProcedureCall, TotalsTables
from shelfcast.session import checkpoint, require_ansi_mode, run_concurrently
from shelfcast.sources.appends import AppendTable
from shelfcast.sources.landing import WORKBOOKS, Landing
from shelfcast.sources.namespaces import Namespace

# Count rows and non-null quantities so that deletes can drop an empty group or reset its sum to null.
MEASURES = ("qtd_venda", "all_rows", "filled_rows")
GROUP_SUMS_SCHEMA = GROUPS_SCHEMA | dict.fromkeys(MEASURES, "bigint")


@dataclass(frozen=True)
class SalesSettings:
    """Input and output settings for the sales job. Each namespace is a warehouse subfolder of the same name.

    By default, a re-upload of a path already in the sales table is reported but not loaded. With
    ``replace_corrected``, a valid re-upload replaces the path's rows, and totals are overwritten instead of merged.
    With ``reload_paths``, every run appends all ready workbooks, so a second run doubles the totals.
    """

    landing_folder: str
    warehouse_folder: str
    processing_namespace: str = "processing"
    refined_namespace: str = "refined"
    sales_table: str = "sales_fact"
    totals_tables: Mapping[str, str] = field(default_factory=dict)
    reload_paths: bool = False
    replace_corrected: bool = False

    def __post_init__(self):
        if self.reload_paths and self.replace_corrected:
            raise ValueError(
                "a path's workbook is either loaded again or replaces its rows, not both"
            )


class SalesJob:
    """Loads sales and totals, creating namespaces and tables if needed. ``run`` can be retried after any interruption.

    The ``held_deliveries``, ``unsound_workbooks`` and ``corrected_workbooks`` reports are written to the
    processing namespace.
    """

    def __init__(self, spark: SparkSession, settings: SalesSettings):
        require_ansi_mode(spark)
        self.spark = spark
        self.settings = settings
        self.landing = Landing(spark, settings.landing_folder, WORKBOOKS)
        self.processing, self.refined = (
            Namespace(spark, f"{settings.warehouse_folder}/{name}", name)
            for name in (settings.processing_namespace, settings.refined_namespace)
        )
        self.totals = TotalsTables(self.refined, settings.totals_tables)

    def run(self, expected_files: DataFrame | None = None) -> list[ProcedureCall]:
        """Load the deliveries whose ``expected_files`` have all landed (every path if omitted), then update totals."""
        receipts = self.landing.receipts()
        if expected_files is None:
            self._load(receipts)
        else:
            deliveries = checkpoint(
                delivery_status(expected_files, path_arrivals(receipts))
            )
            ready = deliveries.filter("ready_at IS NOT NULL").select("delivery_id")
            incomplete = deliveries.filter("ready_at IS NULL").drop("ready_at")
            ready_paths = lookup_join(
                expected_paths(expected_files), ready, ["delivery_id"], "left_semi"
            )
            run_concurrently(
                self.spark,
                lambda: self._load(
                    lookup_join(receipts, ready_paths, ["object_path"], "left_semi")
                ),
                lambda: self.processing.report("held_deliveries", incomplete),
            )
        return self.call(rollup.name for rollup in ROLLUPS)

    def call(self, procedure_names: Iterable[str]) -> list[ProcedureCall]:
        """Update the named rollups from the stored sales table, which must exist.

        Aggregates are maintained in ``<table>_group_sums``, so only folders changed since the last update are read.
        """
        rollups = get_rollups_by_name(procedure_names)
        table_name = self.settings.sales_table
        sales = AppendTable.open(self.spark, self.processing.folder / table_name)
        sums = self.processing.table(f"{table_name}_group_sums", GROUP_SUMS_SCHEMA)
        batch_id = sales.version().number
        aggregates = SalesAggregates(
            _apply_sum_deltas(
                sums.read(), *sales.changes_after(sums.version().last_batch)
            )
        )

        def update_totals() -> list[ProcedureCall]:
            if self.settings.replace_corrected:
                return self.totals.replace_fresh(aggregates, rollups, batch_id)
            return self.totals.merge_fresh(aggregates, rollups)

        return run_concurrently(
            self.spark, update_totals, lambda: sums.replace(aggregates.groups, batch_id)
        )[0]

    def _load(self, receipts: DataFrame) -> None:
        loader = SalesLoads(self.processing, self.settings.sales_table, self.landing)
        if self.settings.replace_corrected:
            loader.keep_latest_sound(receipts)
        else:
            loader.append_latest(receipts, again=self.settings.reload_paths)


def _apply_sum_deltas(
    sums: DataFrame, added: DataFrame, removed: DataFrame | None
) -> DataFrame:
    def compute_deltas(sales: DataFrame, sign: int) -> DataFrame:
        groups = group_sales(sales, further=[F.count("qtd_venda").alias("filled_rows")])
        signed_exprs = (
            f"{sign} * {name} AS {name}" if name in MEASURES else name
            for name in GROUP_SUMS_SCHEMA
        )
        return groups.withColumnRenamed("sale_rows", "all_rows").selectExpr(
            *signed_exprs
        )

    deltas = (
        compute_deltas(added, 1)
        if removed is None
        else compute_deltas(added, 1).union(compute_deltas(removed, -1))
    )
    updated_sums = add_up(sums, deltas, MEASURES).filter("all_rows > 0")
    return updated_sums.withColumn(
        "qtd_venda", F.expr("if(filled_rows > 0, qtd_venda, NULL)")
    )
