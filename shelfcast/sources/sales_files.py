"""Parsing and validation shared by the workbook and CSV sales file readers.

The readers return *validated records*: one row per data row with ``file_id``, a 1-based ``record_no``, the
typed columns and ``problem``, which is null for a valid row. A file with no data rows produces one row with
a null ``record_no``, so every file gets a validation result. A file is valid if none of its rows has a problem.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.parsing import parse_day, parse_integer
from shelfcast.operators.keyed import SizedLookup, earliest
from shelfcast.schemas import SALE_SCHEMA
from shelfcast.session import checkpoint

HEADER_NAMES = [name.upper() for name in SALE_SCHEMA]


def header_faults() -> Column:
    """Return the required names that are missing or duplicated in ``header``, or null if there is no header."""
    required = ", ".join(f"'{name}'" for name in HEADER_NAMES)
    invalid_names = F.expr(
        f"filter(array({required}), name -> size(filter(header, cell -> cell = name)) <> 1)"
    )
    return F.when(F.isnotnull("header"), invalid_names)


def find_header_positions() -> Column:
    """Return ``positions``, a struct of each sale column's 0-based index in ``header``; null for an invalid header."""
    fields = ", ".join(
        f"int(array_position(header, '{name.upper()}')) - 1 AS {name}"
        for name in SALE_SCHEMA
    )
    return F.when(F.size(header_faults()) == 0, F.expr(f"struct({fields})")).alias(
        "positions"
    )


def extract_raw_cells(positions: Mapping[str, int | str]) -> Column:
    """Return ``raw``, a struct of the text at the named ``positions`` in ``cells``. Empty cells become null."""
    fields = ", ".join(
        f"nullif(get(cells, {position}), '') AS {name}"
        for name, position in positions.items()
    )
    return F.expr(f"struct({fields}) AS raw")


def extract_raw_sale_cells() -> Column:
    """Apply ``extract_raw_cells`` to the six sale columns, using the indexes in the ``positions`` column."""
    return extract_raw_cells({name: f"positions.{name}" for name in SALE_SCHEMA})


def parse_sale_cells() -> dict[str, Column]:
    """Parse the six sale columns from ``raw`` into their declared types."""
    parsers = {"bigint": parse_integer, "date": parse_day, "string": lambda text: text}
    return {
        name: parsers[sql_type](F.col(f"raw.{name}"))
        for name, sql_type in SALE_SCHEMA.items()
    }


def get_cast_error(columns: Mapping[str, str]) -> Column:
    """Return an error naming the first of ``columns`` whose non-null ``raw`` value failed to cast, if any."""
    cases = " ".join(
        f"WHEN {name} IS NULL AND raw.{name} IS NOT NULL THEN 'misfit {name}'"
        for name, sql_type in columns.items()
        if sql_type != "string"
    )
    return F.expr(f"CASE {cases} END")


class FileValidationResult(NamedTuple):
    """The data rows of valid files, and one row per rejected file with its first ``problem`` and ``record_no``."""

    sound_rows: DataFrame
    refused_files: DataFrame


def validate_files(records: DataFrame, *extra_cols: str) -> FileValidationResult:
    """Accept or reject each file as a whole. ``records`` is checkpointed to shared storage to avoid reparsing.

    ``extra_cols`` names additional columns to keep for rejected files.
    """
    records = checkpoint(records)
    invalid_records = records.filter("problem IS NOT NULL").select(
        "file_id", *extra_cols, "record_no", "problem"
    )
    rejected_files = SizedLookup(earliest(invalid_records, ["file_id"], ["record_no"]))
    data_rows = records.filter("record_no IS NOT NULL")
    return FileValidationResult(
        rejected_files.join_onto(data_rows, ["file_id"], "left_anti"),
        rejected_files.rows,
    )
