"""CSV import and export: convert workbooks, load staged files and export episodes.

Each file is loaded in full or rejected. Rejected files are listed in the ``<table>_refused_files`` report.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.episodes import current_rows
from shelfcast.operators.keyed import SizedLookup, latest_per_key, lookup_join
from shelfcast.schemas import EPISODE_SCHEMA, SALE_SCHEMA, UPLOAD_SCHEMA, Columns
from shelfcast.session import run_concurrently
from shelfcast.sources.appends import AppendTable
from shelfcast.sources.csv_files import (
    CATALOG_LAYOUT,
    SALES_LAYOUT,
    VERBATIM_LAYOUT,
    parse_catalog_csv,
    parse_sales_csv,
    split_records,
)
from shelfcast.sources.csv_pieces import read_csv_splits
from shelfcast.sources.landing import Landing
from shelfcast.sources.namespaces import Namespace
from shelfcast.sources.sales_files import validate_files
from shelfcast.sources.tables import CsvTable, Table
from shelfcast.sources.workbooks import convert_workbooks_to_csv

STAGED_SALE_SCHEMA = {"file_id": "bigint", **SALE_SCHEMA}
EXPORTED_EPISODE_SCHEMA = {"show_id": "string", **EPISODE_SCHEMA}


def convert_workbooks(
    landing: Landing, staging: Landing, report_namespace: Namespace
) -> None:
    """Convert each landed workbook that is not yet staged to a CSV file with the same id.

    Uploads that cannot be opened as workbooks are listed in the ``unopened_workbooks`` report.
    """
    pending = staging.not_landed(landing.receipts())
    csv_path = F.concat(F.regexp_replace("object_path", r"\.xlsx\z", ""), F.lit(".csv"))
    # There is no shuffle before the write, so a file's chunks reach its writer together and in order.
    staging.put(
        convert_workbooks_to_csv(pending, landing).withColumn("object_path", csv_path)
    )
    report_namespace.report("unopened_workbooks", staging.not_landed(pending))


def read_staged_records(
    staging: Landing, receipts: DataFrame | None = None, key: str = "file_id"
) -> DataFrame:
    """Return the raw records of the staged files as the file's ``key``, zero-based ``record_no`` and ``csv_record``."""
    splits = read_csv_splits(staging, VERBATIM_LAYOUT, receipts)
    records = splits.select(
        "*", F.posexplode(split_records(F.col("body"))).alias("offset", "csv_record")
    )
    file_records = records.filter("offset > 0 OR is_first_piece")
    return file_records.selectExpr(
        key, "records_before + offset AS record_no", "csv_record"
    )


def append_sales_csv(
    namespace: Namespace,
    staging: Landing,
    receipts: DataFrame | None = None,
    table_name: str = "staged_sales",
) -> AppendTable:
    """Append the valid sales files in ``receipts`` (default: all). Not idempotent: a rerun appends them again."""
    table = namespace.append_table(table_name, STAGED_SALE_SCHEMA)
    valid_rows, rejected_files = validate_files(
        parse_sales_csv(read_csv_splits(staging, SALES_LAYOUT, receipts))
    )
    run_concurrently(
        namespace.spark,
        lambda: table.append(valid_rows.select(*STAGED_SALE_SCHEMA)),
        lambda: namespace.report(f"{table_name}_refused_files", rejected_files),
    )
    return table


def append_new_sales_csv(
    namespace: Namespace, staging: Landing, table_name: str = "staged_sales"
) -> AppendTable:
    """Append the valid staged files that have no rows in the table yet, so that reruns are idempotent.

    Loaded file ids are tracked in ``<table>_files`` to avoid rescanning earlier appends.
    """
    loaded_files = namespace.append_table(f"{table_name}_files", {"file_id": "bigint"})
    new_rows, batch_id = namespace.append_table(
        table_name, STAGED_SALE_SCHEMA
    ).unseen_by(loaded_files)
    loaded_files.append(new_rows.select("file_id").distinct(), batch_id)
    pending = lookup_join(
        staging.receipts(), loaded_files.read(), ["file_id"], "left_anti"
    )
    return append_sales_csv(namespace, staging, pending, table_name)


def replace_from_csv(
    namespace: Namespace,
    table_name: str,
    fields: Columns,
    staging: Landing,
    receipts: DataFrame | None = None,
    keep_other_paths: bool = False,
) -> Table:
    """Load the latest valid staged catalog file for each path, using ``fields`` as the schema.

    ``receipts`` selects the files (default: all). They overwrite the whole table or, with
    ``keep_other_paths``, only the rows of paths that have a valid version among them.
    """
    table = namespace.table(
        table_name, {"object_path": "string", "file_id": "bigint", **fields}
    )
    receipts = staging.receipts() if receipts is None else receipts
    valid_rows, rejected_files = validate_files(
        parse_catalog_csv(read_csv_splits(staging, CATALOG_LAYOUT, receipts), fields)
    )

    def load() -> None:
        valid_files = lookup_join(
            receipts.select(*UPLOAD_SCHEMA), rejected_files, ["file_id"], "left_anti"
        )
        latest_files = SizedLookup(
            latest_per_key(valid_files, ["object_path"], ["landed_at", "file_id"])
        )
        rows = latest_files.join_onto(valid_rows, ["file_id"]).select(*table.columns)
        if keep_other_paths:
            rows = rows.union(
                latest_files.join_onto(table.read(), ["object_path"], "left_anti")
            )
        table.replace(rows)

    run_concurrently(
        namespace.spark,
        load,
        lambda: namespace.report(f"{table_name}_refused_files", rejected_files),
    )
    return table


def export_episodes(
    namespace: Namespace, loads: DataFrame, export_name: str = "episodes_csv"
) -> CsvTable:
    """Write each show's current episodes as CSV files with a header, overwriting any previous export."""
    export = namespace.csv_table(export_name, EXPORTED_EPISODE_SCHEMA)
    export.replace(current_rows(loads).select(*EXPORTED_EPISODE_SCHEMA))
    return export
