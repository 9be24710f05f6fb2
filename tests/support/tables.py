"""Helpers for writing small input tables and comparing results regardless of row order."""

from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelfcast.schemas import INPUT_TABLE_SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_arrow_table(columns, rows):
    schema = pa.schema(
        {name: ARROW_TYPES[sql_type] for name, sql_type in columns.items()}
    )
    return pa.Table.from_pylist(
        [dict(zip(columns, row, strict=True)) for row in rows], schema
    )


def write_tables(data_dir, **tables):
    """Write each list of tuples to Parquet as the named input table and return the data directory."""
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(INPUT_TABLE_SCHEMAS[name], rows),
            Path(data_dir, f"{name}.parquet"),
        )
    return str(data_dir)


def table_rows(data_dir, name):
    """Read an input table as a list of dicts."""
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()


def collect_rows(df):
    """Collect a DataFrame as a list of tuples."""
    return list(
        zip(*(column.to_pylist() for column in df.toArrow().columns), strict=True)
    )


def get_unchanged_partitions(old_paths, table):
    """Return the sorted names of the table's partition directories that are still under ``old_paths``."""
    return sorted(
        path.rpartition("/")[2]
        for path in table.paths()
        if path.startswith(tuple(old_paths))
    )


def list_pointer_files(root_dir):
    """Return the version pointer files of all tables under ``root_dir``. Every table change adds one."""
    return set(Path(root_dir).rglob("_version_*.json"))


def stop(*args, **kwargs):
    """Raise ``InterruptedError``. Patch this over any step to interrupt a job at that point."""
    raise InterruptedError


def run_sql(data_dir, sql):
    """Run a DuckDB query against the Parquet tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for file in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(file)).create_view(file.stem)
        return pa.table(connection.sql(sql))


def assert_rows(df, expected):
    """Assert that ``df`` has exactly the expected rows, including duplicates. Floats are compared with a tolerance."""

    def sort_key(row):
        return repr([value for value in row if not isinstance(value, float)])

    actual_rows = sorted(collect_rows(df), key=sort_key)
    expected_rows = sorted(map(tuple, expected), key=sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        approx_row = tuple(
            (
                pytest.approx(value, rel=1e-9, abs=1e-9)
                if isinstance(value, float)
                else value
            )
            for value in expected_row
        )
        assert actual_row == approx_row, f"found {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(df, data_dir, sql):
    """Assert that ``df`` has the same columns, types and rows as the SQL query result."""
    expected = run_sql(data_dir, sql)
    actual_columns = [(name, ARROW_TYPES[sql_type]) for name, sql_type in df.dtypes]
    assert actual_columns == [
        (field.name, field.type) for field in expected.schema
    ], actual_columns
    assert_rows(
        df, zip(*(column.to_pylist() for column in expected.columns), strict=True)
    )
