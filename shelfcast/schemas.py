"""Explicit schemas for the input tables. Types are never inferred from data.

Sales columns keep the Portuguese names used in the workbooks: ``marca`` is the brand, ``linha`` the product
line, ``data_venda`` the sale date, ``mes_venda`` and ``ano_venda`` its month and year, and
``qtd_venda`` the units sold.
"""

from collections.abc import Mapping

Columns = Mapping[str, str]
"""Ordered mapping of column names to Spark SQL types."""

SALE_SCHEMA = {
    "id_marca": "bigint",
    "marca": "string",
    "id_linha": "bigint",
    "linha": "string",
    "data_venda": "date",
    "qtd_venda": "bigint",
}
SALES_FACT_SCHEMA = {
    "load_id": "bigint",
    "source_file": "string",
    "loaded_at": "timestamp_ntz",
    **SALE_SCHEMA,
}
BRAND_MONTH_TOTALS_SCHEMA = {
    "id": "bigint",
    "id_marca": "bigint",
    "marca": "string",
    "mes_venda": "bigint",
    "ano_venda": "bigint",
    "qtd_venda": "bigint",
}
EXPECTED_FILES_SCHEMA = {
    "delivery_id": "bigint",
    "input_name": "string",
    "object_path": "string",
}

UPLOAD_SCHEMA = {
    "file_id": "bigint",
    "object_path": "string",
    "landed_at": "timestamp_ntz",
}

SHOW = {
    "name": "string",
    "description": "string",
    "id": "string",
    "total_episodes": "bigint",
}
EPISODE_SCHEMA = {
    "id": "string",
    "name": "string",
    "description": "string",
    "release_date": "date",
    "duration_ms": "bigint",
    "language": "string",
    "explicit": "boolean",
    "type": "string",
}
EPISODE_DETAIL_COLUMNS = [name for name in EPISODE_SCHEMA if name != "id"]
EPISODE_LOADS_SCHEMA = {
    "row_id": "bigint",
    "run_no": "bigint",
    "show_id": "string",
    "loaded_at": "timestamp_ntz",
    **EPISODE_SCHEMA,
}

SEARCH_REQUEST_SCHEMA = {
    "reply_id": "bigint",
    "search_text": "string",
    "fetched_at": "timestamp_ntz",
}
PAGE_REQUEST_SCHEMA = {
    "page_id": "bigint",
    "crawl_id": "bigint",
    "show_id": "string",
    "url": "string",
    "fetched_at": "timestamp_ntz",
}

INPUT_TABLE_SCHEMAS = {
    "expected_files": EXPECTED_FILES_SCHEMA,
    "workbook_files": {**UPLOAD_SCHEMA, "file_bytes": "binary"},
    "sales_csv_files": {**UPLOAD_SCHEMA, "body": "string"},
    "sales_fact": SALES_FACT_SCHEMA,
    "stored_brand_month": BRAND_MONTH_TOTALS_SCHEMA,
    "search_replies": {**SEARCH_REQUEST_SCHEMA, "body": "string"},
    "episode_pages": {**PAGE_REQUEST_SCHEMA, "body": "string"},
    "catalog_csv_files": {**UPLOAD_SCHEMA, "kind": "string", "body": "string"},
    "episode_loads": EPISODE_LOADS_SCHEMA,
    "stored_phrase_episodes": EPISODE_SCHEMA,
}


class SchemaMismatchError(ValueError):
    """Raised when the columns or types of a table or DataFrame do not match its declared schema."""


def to_ddl(schema: Columns) -> str:
    """Format the schema as a DDL string."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in schema.items())


def require_columns(actual: Columns, expected: Columns, dataset_name: str) -> None:
    """Validate columns and types by name rather than position, so column order can never swap two values."""
    if dict(actual) != dict(expected):
        raise SchemaMismatchError(
            f"{dataset_name}: expected ({to_ddl(expected)}), found ({to_ddl(actual)})"
        )
