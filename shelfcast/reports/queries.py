"""Named report queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.functions.text import DEFAULT_PHRASE, names_phrase
from shelfcast.operators.episodes import current_rows
from shelfcast.operators.rollups import (
    BRAND_MONTH,
    IS_REJECTED,
    LINE_BRAND,
    LINE_MONTH,
    MONTH,
    STACKED_SCHEMA,
    group_sales,
)
from shelfcast.reports import brands, catalog, mentions, totals
from shelfcast.schemas import EPISODE_SCHEMA
from shelfcast.sources.datasets import read_episode_loads, read_sales, read_table
from shelfcast.sources.namespaces import Namespace


def sales_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute units sold per month. Returns the merge source without persisting it."""
    return MONTH.totals(read_sales(spark, data_dir))


def sales_by_line_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute units sold per product line and brand. Returns the merge source without persisting it."""
    return LINE_BRAND.totals(read_sales(spark, data_dir))


def sales_by_brand_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute units sold per brand and month. Returns the merge source without persisting it."""
    return BRAND_MONTH.totals(read_sales(spark, data_dir))


def sales_by_line_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute units sold per product line and month. Returns the merge source without persisting it."""
    return LINE_MONTH.totals(read_sales(spark, data_dir))


def sales_rollups_one_pass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all four rollups in a single scan, labeled by ``rollup_name``, without persisting them."""
    return (
        group_sales(read_sales(spark, data_dir))
        .filter(f"NOT {IS_REJECTED}")
        .select(*STACKED_SCHEMA)
    )


def sales_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate units sold for every combination of brand, line and period, from monthly detail to the grand total."""
    return totals.sales_subtotals(read_sales(spark, data_dir))


def top_lines_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three best-selling product lines per month, each with its top brand."""
    return totals.top_lines_per_month(read_sales(spark, data_dir))


def line_brand_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank line-brand pairs by units sold to measure sales concentration."""
    return totals.line_brand_concentration(read_sales(spark, data_dir))


def late_sales_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track how late-arriving rows restated each product line's monthly total."""
    return totals.late_sales_restatement(read_sales(spark, data_dir))


def brand_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each brand's monthly sales month over month and year over year."""
    return brands.brand_year_over_year(read_sales(spark, data_dir))


def brand_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled monthly series per brand, with year-to-date and trailing twelve-month units."""
    return brands.brand_running_totals(read_sales(spark, data_dir))


def brand_share_of_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each brand's yearly share of a product line, and that line's share of the brand."""
    return brands.brand_share_of_line(read_sales(spark, data_dir))


def brand_label_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each brand's labels with their validity periods, exposing renames that merges overwrite."""
    return brands.brand_label_history(read_sales(spark, data_dir))


def brand_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the IDs that belong to the same renamed or re-registered brand, and total their units."""
    return brands.brand_identity_groups(read_sales(spark, data_dir))


def current_phrase_episodes(
    spark: SparkSession, data_dir: str, phrase: str = DEFAULT_PHRASE
) -> DataFrame:
    """Return the current episodes whose name contains the exact phrase (the source of the phrase merge)."""
    return (
        current_rows(read_episode_loads(spark, data_dir))
        .filter(names_phrase(phrase))
        .select("show_id", *EPISODE_SCHEMA)
    )


def episode_run_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the episodes added, removed or updated between consecutive catalog runs."""
    return catalog.episode_run_changes(read_episode_loads(spark, data_dir))


def episode_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a history table of all episode versions and the runs in which each was valid."""
    versions_df = catalog.episode_versions(read_episode_loads(spark, data_dir))
    history_table = Namespace.scratch(spark, "catalog").table(
        "episode_history", dict(versions_df.dtypes)
    )
    history_table.replace(versions_df)
    return history_table.read()


def show_release_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each show's episode count, listening time, primary language and release cadence."""
    return catalog.show_release_profile(read_episode_loads(spark, data_dir))


def search_rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shows that enter, leave or change rank on a search's first page between consecutive fetches."""
    return catalog.search_rank_changes(read_table(spark, data_dir, "search_replies"))


def brand_mentions_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the episodes mentioning each brand per month, alongside that month's units sold."""
    return mentions.brand_mentions_by_month(
        read_episode_loads(spark, data_dir), read_sales(spark, data_dir)
    )


def sales_around_mentions(
    spark: SparkSession, data_dir: str, phrase: str = DEFAULT_PHRASE
) -> DataFrame:
    """Compute units sold per line in the week before and the week after each episode that mentions the phrase."""
    return mentions.sales_around_mentions(
        read_episode_loads(spark, data_dir), read_sales(spark, data_dir), phrase
    )
