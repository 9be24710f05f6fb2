"""Batch jobs exposed as named queries. Each reads a data folder's tables and writes to a new scratch namespace.

Queries that take ``first_cutoff`` replay two runs: one over the rows loaded before that date, then one over
all rows. This shows how a job behaves on tables populated by an earlier run.
"""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.functions.periods import PERIOD_COLUMNS, before
from shelfcast.functions.text import DEFAULT_PHRASE
from shelfcast.operators.episodes import current_rows
from shelfcast.operators.partitions import in_partitions
from shelfcast.operators.rollups import (
    BRAND_MONTH,
    LINE_BRAND,
    LINE_MONTH,
    MONTH,
    ROLLUPS,
    Rollup,
)
from shelfcast.plans import sales_upkeep, totals_upkeep
from shelfcast.plans.csv_staging import export_episodes
from shelfcast.plans.pair_totals import PAIR_TOTALS_SCHEMA, merge_by_pair
from shelfcast.plans.phrase_episodes import PhraseTable, CatalogRunReplayer
from shelfcast.plans.totals import TotalsTables
from shelfcast.plans.workbook_loads import WorkbookLoader, salvage_rows
from shelfcast.schemas import SALE_SCHEMA, SALES_FACT_SCHEMA
from shelfcast.session import make_scratch_path, create_small_df, unique_name
from shelfcast.sources.datasets import read_episode_loads, read_sales, read_table
from shelfcast.sources.namespaces import Namespace

FIRST_CUTOFF = "2019-07-01"

CALL_LOG_SCHEMA = {
    "rollup_name": "string",
    "call_no": "bigint",
    "status": "string",
    "source_groups": "bigint",
    "rejected_groups": "bigint",
    "updated_rows": "bigint",
    "inserted_rows": "bigint",
    "stored_rows": "bigint",
}


def month_totals_merge(
    spark: SparkSession, data_dir: str, first_cutoff: str = FIRST_CUTOFF
) -> DataFrame:
    """Return the month table after two merges. Each inserts its own undated row because null ids never match."""
    return _merge_snapshots(
        spark, MONTH, _build_sales_snapshots(read_sales(spark, data_dir), first_cutoff)
    )


def line_brand_totals_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line-brand table after its initial merge, which inserts all groups, even those with duplicate ids."""
    return _merge_snapshots(spark, LINE_BRAND, [read_sales(spark, data_dir)])


def line_month_totals_merge(
    spark: SparkSession, data_dir: str, first_cutoff: str = FIRST_CUTOFF
) -> DataFrame:
    """Return the line-month table after two merges.

    The second merge is rejected if a stored month has two spellings of its line label.
    """
    return _merge_snapshots(
        spark,
        LINE_MONTH,
        _build_sales_snapshots(read_sales(spark, data_dir), first_cutoff),
    )


def brand_month_totals_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a copy of ``stored_brand_month`` with recomputed totals merged in, preserving stored labels."""
    totals = TotalsTables(Namespace.scratch(spark, "totals"))
    table = totals.table(BRAND_MONTH)
    table.replace(read_table(spark, data_dir, "stored_brand_month"))
    totals.merge(read_sales(spark, data_dir), [BRAND_MONTH])
    return table.read()


def line_month_merge_by_year(
    spark: SparkSession, data_dir: str, first_cutoff: str = FIRST_CUTOFF
) -> DataFrame:
    """Return the year-partitioned line-month table after a second merge of only the years affected by later loads."""
    sales = read_sales(spark, data_dir)
    is_old = before("loaded_at", first_cutoff)
    totals = TotalsTables(Namespace.scratch(spark, "totals"), by_year=True)
    totals.merge(sales.filter(is_old), [LINE_MONTH])
    totals_upkeep.merge_affected_years(
        totals, [LINE_MONTH], sales, sales.filter(~is_old)
    )
    return totals.table(LINE_MONTH).read()


def all_rollups_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all four totals tables from one snapshot of the sales table and return their union."""
    totals = TotalsTables(Namespace.scratch(spark, "totals"))
    totals.rebuild(read_sales(spark, data_dir))
    return totals.stacked()


def rollup_procedures_by_name(
    spark: SparkSession, data_dir: str, first_cutoff: str = FIRST_CUTOFF
) -> DataFrame:
    """Call each totals procedure twice by name and return a log with one row per call."""
    totals = TotalsTables(
        Namespace(spark, make_scratch_path(spark, "totals"), unique_name("refined"))
    )
    view_name = unique_name("sales")
    log = []
    try:
        for call_no, sales in enumerate(
            _build_sales_snapshots(read_sales(spark, data_dir), first_cutoff), start=1
        ):
            sales.createOrReplaceTempView(view_name)
            calls = totals.call([rollup.name for rollup in ROLLUPS], view_name)
            log += [(rollup_name, call_no, *result) for rollup_name, *result in calls]
    finally:
        spark.catalog.dropTempView(view_name)
    return create_small_df(spark, CALL_LOG_SCHEMA, log)


def line_brand_merge_by_pair(
    spark: SparkSession, data_dir: str, first_cutoff: str = FIRST_CUTOFF
) -> DataFrame:
    """Return the line-brand table after two merges on the composite key, with one row per id pair."""
    table = Namespace.scratch(spark, "totals").table("pair_totals", PAIR_TOTALS_SCHEMA)
    for merge_no, sales in enumerate(
        _build_sales_snapshots(read_sales(spark, data_dir), first_cutoff), start=1
    ):
        merge_by_pair(table, sales, merge_no)
    return table.read()


def line_brand_merge_hold_conflicts(
    spark: SparkSession, data_dir: str, first_cutoff: str = FIRST_CUTOFF
) -> DataFrame:
    """Return the per-row outcome of a second line-brand merge that skips ambiguous ids."""
    totals = TotalsTables(Namespace.scratch(spark, "totals"))
    earlier_sales, all_sales = _build_sales_snapshots(
        read_sales(spark, data_dir), first_cutoff
    )
    totals.table(LINE_BRAND).replace(LINE_BRAND.totals(earlier_sales))
    return totals.merge_holding_conflicts(all_sales, LINE_BRAND)


def brand_month_merge_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the per-id outcome of merging recomputed totals into ``stored_brand_month``. Nothing is written."""
    stored = read_table(spark, data_dir, "stored_brand_month")
    return totals_upkeep.preview_merge(
        stored, BRAND_MONTH.totals(read_sales(spark, data_dir))
    )


def brand_month_full_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync a copy of ``stored_brand_month`` to fix stale rows, duplicates and outdated labels; return the changes."""
    table = TotalsTables(Namespace.scratch(spark, "totals")).table(BRAND_MONTH)
    table.replace(read_table(spark, data_dir, "stored_brand_month"))
    return totals_upkeep.sync_brand_month(table, read_sales(spark, data_dir))


def touched_years_refresh(
    spark: SparkSession, data_dir: str, first_cutoff: str = "2019-12-01"
) -> DataFrame:
    """Return brand-month totals after applying the later loads; ``refreshed`` flags the rewritten year partitions."""
    sales = read_sales(spark, data_dir)
    is_old = before("loaded_at", first_cutoff)
    table = Namespace.scratch(spark, "totals").table(
        "brand_month_by_year", totals_upkeep.YEARLY_TOTALS_SCHEMA, ["ano_venda"]
    )
    table.replace(totals_upkeep.compute_yearly_totals(sales.filter(is_old)))
    refreshed_years = totals_upkeep.refresh_affected_years(
        table, sales, sales.filter(~is_old)
    )
    return table.read().withColumn(
        "refreshed", in_partitions("ano_venda", refreshed_years)
    )


def sales_fact_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the sales table and return one summary row per month partition, based on the written files."""
    table = sales_upkeep.compact_sales(
        Namespace.scratch(spark, "sales"), read_sales(spark, data_dir)
    )
    return sales_upkeep.summarize_month_partitions(table)


def superseded_load_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly row and unit counts before and after rewriting the sales table without superseded loads."""
    sales = read_sales(spark, data_dir)
    repaired = Namespace.scratch(spark, "sales").table("sales_fact", SALES_FACT_SCHEMA)
    repaired.replace(
        sales_upkeep.drop_superseded_loads(sales.select(*SALES_FACT_SCHEMA))
    )
    return sales_upkeep.compare_months(sales, repaired.read())


def deduplicated_month_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly row and unit counts before and after deduplicating sales rows across all loads."""
    sales = read_sales(spark, data_dir)
    deduplicated = Namespace.scratch(spark, "sales").table(
        "distinct_sales", SALE_SCHEMA
    )
    deduplicated.replace(sales_upkeep.distinct_sales(sales.select(*SALE_SCHEMA)))
    comparison = sales_upkeep.compare_months(sales, deduplicated.read())
    return comparison.toDF(
        *PERIOD_COLUMNS, "all_rows", "distinct_rows", "all_qtd", "distinct_qtd"
    )


def sales_job_restart(
    spark: SparkSession, data_dir: str, stopped_on: str = "2020-02-01"
) -> DataFrame:
    """Return each upload's status after recovering from the worst-case failure: rows appended but not yet logged.

    The first run processes the uploads that landed before ``stopped_on``. A new loader then resumes from
    stored state over all uploads, and a third run is a no-op.
    """
    uploads = read_table(spark, data_dir, "workbook_files")
    namespace = Namespace.scratch(spark, "sales")
    WorkbookLoader(namespace).append_new(
        uploads.filter(before("landed_at", stopped_on))
    )
    restarted = WorkbookLoader(namespace)
    restarted.run(uploads)
    restarted.run(uploads)
    return restarted.account()


def workbook_rows_salvage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid sales rows of all readable workbooks, including workbooks that a strict load would reject."""
    return salvage_rows(
        Namespace.scratch(spark, "sales"), read_table(spark, data_dir, "workbook_files")
    )


def phrase_episodes_merge(
    spark: SparkSession, data_dir: str, phrase: str = DEFAULT_PHRASE
) -> DataFrame:
    """Return a copy of ``stored_phrase_episodes`` after upserting current episodes whose name contains the phrase."""
    phrase_table = PhraseTable(Namespace.scratch(spark, "catalog"), phrase)
    phrase_table.table.replace(read_table(spark, data_dir, "stored_phrase_episodes"))
    phrase_table.merge(current_rows(read_episode_loads(spark, data_dir)))
    return phrase_table.table.read()


def phrase_episodes_run_replay(
    spark: SparkSession, data_dir: str, phrase: str = DEFAULT_PHRASE
) -> DataFrame:
    """Return the phrase table after replaying all runs of ``episode_loads``, with a restart after the second."""
    loads = read_episode_loads(spark, data_dir)
    namespace = Namespace.scratch(spark, "catalog")
    CatalogRunReplayer(namespace, phrase).run(loads, stop_after=2)
    restarted = CatalogRunReplayer(namespace, phrase)
    restarted.run(loads)
    return restarted.phrases.table.read()


def episodes_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current episodes after a CSV round trip, which is lossless except that empty strings become null."""
    return export_episodes(
        Namespace.scratch(spark, "exports"), read_episode_loads(spark, data_dir)
    ).read()


def _build_sales_snapshots(sales: DataFrame, first_cutoff: str) -> list[DataFrame]:
    return [sales.filter(before("loaded_at", first_cutoff)), sales]


def _merge_snapshots(
    spark: SparkSession, rollup: Rollup, snapshots: list[DataFrame]
) -> DataFrame:
    totals = TotalsTables(Namespace.scratch(spark, "totals"))
    for sales in snapshots:
        totals.merge(sales, [rollup])
    return totals.table(rollup).read()
