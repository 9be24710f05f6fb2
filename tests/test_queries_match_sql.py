"""Tests that each query with a reference SQL file matches the result of running that SQL in DuckDB."""

import importlib
from pathlib import Path

import pytest

import shelfcast
from tests.support.tables import assert_matches_sql

SQL_DIRS = [
    Path(shelfcast.__file__).parent / package / "sql"
    for package in ("audits", "models", "plans", "reports")
]
SQL_FILES = sorted(
    sql_file for sql_dir in SQL_DIRS for sql_file in sql_dir.glob("*.sql")
)


def get_query_for_sql_file(sql_file):
    return getattr(
        importlib.import_module(f"shelfcast.{sql_file.parent.parent.name}.queries"),
        sql_file.stem,
    )


@pytest.mark.parametrize("statement", SQL_FILES, ids=lambda path: path.stem)
def test_query_matches_reference_sql(spark, data_dir, statement):
    assert_matches_sql(
        get_query_for_sql_file(statement)(spark, data_dir),
        data_dir,
        statement.read_text(encoding="utf-8"),
    )
