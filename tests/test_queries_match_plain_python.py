"""Tests that queries over workbooks, CSV files and JSON responses match plain Python reference implementations."""

import pytest

from shelfcast.audits import queries as audits
from shelfcast.plans import queries as plans
from shelfcast.reports import queries as reports
from tests.support import plain_catalog, plain_files
from tests.support.tables import assert_rows

CASES = [
    (plans.workbook_rows_salvage, plain_files.workbook_rows_salvage),
    (plans.sales_job_restart, plain_files.sales_job_restart),
    (audits.workbook_error_report, plain_files.workbook_error_report),
    (audits.repeated_workbook_uploads, plain_files.repeated_workbook_uploads),
    (audits.csv_schema_inference, plain_files.csv_schema_inference),
    (audits.page_chain_check, plain_catalog.page_chain_check),
    (audits.page_chain_walk, plain_catalog.page_chain_walk),
    (audits.crawl_resume_requests, plain_catalog.crawl_resume_requests),
    (audits.fetch_outages, plain_catalog.fetch_outages),
    (audits.episode_field_profile, plain_catalog.episode_field_profile),
    (audits.episode_item_validation, plain_catalog.episode_item_validation),
    (audits.search_truncation_audit, plain_catalog.search_truncation_audit),
    (audits.show_episode_reconciliation, plain_catalog.show_episode_reconciliation),
    (reports.search_rank_changes, plain_catalog.search_rank_changes),
    (plans.phrase_episodes_run_replay, plain_catalog.phrase_episodes_run_replay),
]


@pytest.mark.parametrize(
    ("query", "expected"), CASES, ids=[query.__name__ for query, _ in CASES]
)
def test_query_matches_plain_python(spark, data_dir, query, expected):
    assert_rows(query(spark, data_dir), expected(data_dir))
