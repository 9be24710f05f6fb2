"""Read xlsx workbooks in parallel. Each task decompresses its own files, so no shuffle is needed.

The readers accept either uploads with ``file_id`` and ``file_bytes`` columns, or receipts plus the ``landing`` zone
that stores their files. All columns except ``file_bytes`` are passed through.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.batches import batched_by_size, limit_arrow_batch_size, iter_python_rows
from shelfcast.functions.parsing import parse_serial_date
from shelfcast.schemas import SALE_SCHEMA, to_ddl
from shelfcast.sources.csv_files import escape_csv_field
from shelfcast.sources.landing import Landing
from shelfcast.sources.sales_files import (
    header_faults,
    find_header_positions,
    get_cast_error,
    extract_raw_cells,
    parse_sale_cells,
)
from shelfcast.sources.xlsx import CORRUPT_WORKBOOK_ERRORS, SheetRow, read_first_sheet

ROWS_PER_CHUNK = 4096
CHUNKS_PER_BATCH = 64

CHUNK_SCHEMA = {
    "header": "array<string>",
    "header_columns": "array<bigint>",
    "from_1904": "boolean",
    "records_before": "bigint",
    "rows": "array<struct<sheet_row: bigint, columns: array<bigint>, cells: array<string>, is_number: array<boolean>>>",
}


def read_sheet_chunks(uploads: DataFrame, landing: Landing | None = None) -> DataFrame:
    """Read the first sheet of each upload as consecutive chunks of data rows, each with the sheet's header.

    Every upload produces at least one chunk, with a null ``header`` if the workbook is unreadable. Only non-empty
    cells are included, along with their column indices.
    """
    columns = _get_passthrough_columns(uploads) | CHUNK_SCHEMA
    if landing:
        return landing.unpack(uploads, _unpack, columns)
    schema = StructType.fromDDL(to_ddl(columns))
    arrow_schema = to_arrow_schema(schema)
    limit_arrow_batch_size(uploads.sparkSession)
    return uploads.mapInArrow(
        lambda batches: _unpack(arrow_schema, iter_python_rows(batches)), schema
    )


def parse_workbook_records(
    uploads: DataFrame, landing: Landing | None = None
) -> DataFrame:
    """Parse and validate workbook records (see ``sales_files``), adding ``sheet_row``, ``raw`` and ``header_faults``."""
    rows_df = (
        read_sheet_chunks(uploads, landing)
        .select("*", find_header_positions(), header_faults().alias("header_faults"))
        .select("*", F.posexplode_outer("rows").alias("offset", "row"))
        .selectExpr("*", "records_before + offset + 1 AS record_no", "row.*")
    )
    typed_columns = parse_sale_cells()
    date_from_serial = parse_serial_date(F.col("raw.data_venda"), F.col("from_1904"))
    cell_indices = {
        name: f"int(array_position(columns, header_columns[positions.{name}])) - 1"
        for name in SALE_SCHEMA
    }
    is_serial_date = F.expr(f"get(is_number, {cell_indices['data_venda']})")
    typed_columns["data_venda"] = F.when(is_serial_date, date_from_serial).otherwise(
        typed_columns["data_venda"]
    )
    validation_error = (
        F.when(F.isnull("header_faults"), "cannot_open")
        .when(F.isnull("positions"), "header")
        .otherwise(get_cast_error(SALE_SCHEMA))
        .alias("problem")
    )
    return (
        rows_df.select("*", extract_raw_cells(cell_indices))
        .withColumns(typed_columns)
        .select(
            *_get_passthrough_columns(uploads),
            "record_no",
            "sheet_row",
            *SALE_SCHEMA,
            validation_error,
            "raw",
            "header_faults",
        )
    )


def convert_workbooks_to_csv(
    uploads: DataFrame, landing: Landing | None = None
) -> DataFrame:
    """Convert readable workbooks to CSV. Each file's text is split across the ``body`` values of consecutive rows.

    Columns up to the last header column are kept unchanged, except that Excel serial dates in DATA_VENDA
    are converted to dates. An empty sheet produces an empty body.
    """
    last_column = F.try_element_at("header_columns", F.lit(-1))

    def format_line(
        columns: Column, format_field: Callable[[Column, Column], Column]
    ) -> Column:
        """Build a CSV line from sparse cells, padding skipped columns with commas."""

        def repeat_commas(start: Column, end: Column) -> Column:
            return F.repeat(F.lit(","), (end - F.coalesce(start, F.lit(0))).cast("int"))

        output_columns = F.filter(columns, lambda column: column <= last_column)
        fields = F.transform(
            output_columns,
            lambda column, i: F.concat(
                repeat_commas(F.get(columns, i - 1), column), format_field(column, i)
            ),
        )
        return F.concat_ws(
            "",
            fields,
            repeat_commas(F.array_max(output_columns), last_column),
            F.lit("\n"),
        )

    def format_data_line(row: Column) -> Column:
        def format_field(column: Column, i: Column) -> Column:
            cell = row["cells"][i]
            is_serial_date = row["is_number"][i] & F.array_contains(
                "day_columns", column
            )
            date_text = F.when(
                is_serial_date,
                parse_serial_date(cell, F.col("from_1904")).cast("string"),
            )
            return escape_csv_field(F.coalesce(date_text, cell))

        return format_line(row["columns"], format_field)

    header_csv = format_line(
        F.col("header_columns"), lambda _, i: escape_csv_field(F.col("header")[i])
    )
    header_line = F.when(F.expr("records_before = 0 AND size(header) > 0"), header_csv)
    body = F.concat_ws("", header_line, F.transform("rows", format_data_line))
    date_columns = F.expr(
        "filter(header_columns, (column, at) -> header[at] = 'DATA_VENDA')"
    )
    chunks_df = (
        read_sheet_chunks(uploads, landing)
        .where("header IS NOT NULL")
        .withColumn("day_columns", date_columns)
    )
    return chunks_df.select(*_get_passthrough_columns(uploads), body.alias("body"))


def _get_passthrough_columns(uploads: DataFrame) -> dict[str, str]:
    return {name: sql_type for name, sql_type in uploads.dtypes if name != "file_bytes"}


def _unpack(schema: pa.Schema, uploads: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    chunks = (
        chunk for upload in uploads for chunk in _read_chunk_batches(upload, schema)
    )
    for chunk_group in batched_by_size(
        chunks, pa.RecordBatch.get_total_buffer_size, CHUNKS_PER_BATCH
    ):
        yield from pa.Table.from_batches(chunk_group).combine_chunks().to_batches()


def _read_chunk_batches(upload: dict, schema: pa.Schema) -> list[pa.RecordBatch]:
    """Buffer all chunks as compact Arrow batches, since even a corrupt last row invalidates the whole sheet."""

    def build_chunk(**fields) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist(
            [upload | {"records_before": 0, "rows": []} | fields], schema
        )

    try:
        rows, from_1904 = read_first_sheet(upload["file_bytes"] or b"")
        header_row = next(rows, SheetRow(0, [], [], []))
        header = {"header": header_row.cells, "header_columns": header_row.columns}
        chunks = [
            build_chunk(
                **header,
                from_1904=from_1904,
                records_before=chunk_index * ROWS_PER_CHUNK,
                rows=chunk_rows,
            )
            for chunk_index, chunk_rows in enumerate(batched(rows, ROWS_PER_CHUNK))
        ]
    except CORRUPT_WORKBOOK_ERRORS:
        return [build_chunk(header=None)]
    return chunks or [build_chunk(**header)]
