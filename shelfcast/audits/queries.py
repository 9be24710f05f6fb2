"""Named queries that run the audits on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.audits import crawls, episodes, files, replies, sales
from shelfcast.functions.text import DEFAULT_PHRASE
from shelfcast.sources.datasets import read_episode_loads, read_sales, read_table


def expected_input_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which deliveries are ready to load and which workbooks are missing or unexpected."""
    expected = read_table(spark, data_dir, "expected_files")
    return files.expected_input_gate(
        expected, read_table(spark, data_dir, "workbook_files")
    )


def misnamed_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing workbooks that landed under a similar name and needlessly block their delivery."""
    expected = read_table(spark, data_dir, "expected_files")
    return files.misnamed_uploads(
        expected, read_table(spark, data_dir, "workbook_files")
    )


def workbook_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report workbook load errors down to the cell, so that senders can fix them."""
    return files.workbook_error_report(read_table(spark, data_dir, "workbook_files"))


def repeated_workbook_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find workbooks that duplicate the sales in an earlier upload and would be double-counted."""
    return files.repeated_workbook_uploads(
        read_table(spark, data_dir, "workbook_files")
    )


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each sales CSV file and flag schema drift from the sales table."""
    return files.csv_schema_inference(read_table(spark, data_dir, "sales_csv_files"))


def rollup_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find concatenated ids that would break merges or add duplicate rows to the rollup tables."""
    return sales.rollup_key_audit(read_sales(spark, data_dir))


def label_drift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find brand and line ids with inconsistent labels, which split their totals across rows."""
    return sales.label_drift_audit(read_sales(spark, data_dir))


def repeated_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loads that exactly duplicate an earlier load, and report the units they added."""
    return sales.repeated_load_audit(read_sales(spark, data_dir))


def restated_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row and unit changes between each reload of a file and its previous load."""
    return sales.restated_loads(read_sales(spark, data_dir))


def mistyped_sale_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sale dates that are implausible for their load and create spurious months, and suggest corrections."""
    return sales.mistyped_sale_years(read_sales(spark, data_dir))


def load_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each load for nulls, duplicate rows and implausible values."""
    return sales.load_quality_profile(read_sales(spark, data_dir))


def daily_sales_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spikes in a brand's daily sales, such as those caused by a mistyped quantity or a duplicate load."""
    return sales.daily_sales_outliers(read_sales(spark, data_dir))


def search_truncation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the results that each search misses because only its first page is fetched."""
    return replies.search_truncation_audit(
        read_table(spark, data_dir, "search_replies")
    )


def episode_item_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find landed episode items and fields that violate the declared schema."""
    return replies.episode_item_validation(read_table(spark, data_dir, "episode_pages"))


def episode_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile all fields and JSON types in the landed episodes to show what the declared schema drops."""
    return replies.episode_field_profile(read_table(spark, data_dir, "episode_pages"))


def page_chain_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each crawl landed all of its pages and that its episode count matches the reported total."""
    return crawls.page_chain_check(read_table(spark, data_dir, "episode_pages"))


def page_chain_walk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each crawl's pages in link order and report how the pagination chain ends."""
    return crawls.page_chain_walk(read_table(spark, data_dir, "episode_pages"))


def crawl_resume_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pending page URLs from which each crawl can resume."""
    return crawls.crawl_resume_requests(read_table(spark, data_dir, "episode_pages"))


def fetch_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report periods of failed page requests by error status, to help tune token refresh and request rates."""
    return crawls.fetch_outages(read_table(spark, data_dir, "episode_pages"))


def repeated_episode_ids(
    spark: SparkSession, data_dir: str, phrase: str = DEFAULT_PHRASE
) -> DataFrame:
    """Find duplicate episode ids within a run and flag those that would cause the phrase merge to be rejected."""
    return episodes.repeated_episode_ids(read_episode_loads(spark, data_dir), phrase)


def phrase_near_misses(
    spark: SparkSession, data_dir: str, phrase: str = DEFAULT_PHRASE
) -> DataFrame:
    """Find episodes that mention the phrase, including those that the exact name filter misses."""
    return episodes.phrase_near_misses(read_episode_loads(spark, data_dir), phrase)


def stale_phrase_episodes(
    spark: SparkSession, data_dir: str, phrase: str = DEFAULT_PHRASE
) -> DataFrame:
    """Find phrase table rows that merges will no longer update, and report the reason."""
    phrase_table = read_table(spark, data_dir, "stored_phrase_episodes")
    return episodes.stale_phrase_episodes(
        phrase_table, read_episode_loads(spark, data_dir), phrase
    )


def show_episode_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each show's reported episode count with the number of episodes loaded."""
    searches = read_table(spark, data_dir, "search_replies")
    return episodes.show_episode_reconciliation(
        searches, read_episode_loads(spark, data_dir)
    )
