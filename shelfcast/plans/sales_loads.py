"""Track which upload of each path is loaded into the sales table, append new paths and apply corrected workbooks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.keyed import SizedLookup, latest_per_key, lookup_join
from shelfcast.operators.rollups import Rollup, group_sales
from shelfcast.schemas import SALE_SCHEMA, SALES_FACT_SCHEMA, UPLOAD_SCHEMA
from shelfcast.session import checkpoint_with_metrics, run_concurrently
from shelfcast.sources.landing import Landing
from shelfcast.sources.namespaces import Namespace
from shelfcast.sources.sales_files import FileValidationResult, validate_files
from shelfcast.sources.workbooks import parse_workbook_records

# Each upload corresponds to one load of the sales table.
LOAD_COLUMN_MAPPING = {
    "file_id": "load_id",
    "object_path": "source_file",
    "landed_at": "loaded_at",
}
LANDING_SORT_COLUMNS = ["landed_at", "file_id"]


def validate_workbooks(landing: Landing, receipts: DataFrame) -> FileValidationResult:
    """Return the rows of the valid workbooks in ``receipts``, in the sales table schema, and the invalid workbooks."""
    records = parse_workbook_records(receipts, landing).select(
        *UPLOAD_SCHEMA, "record_no", "problem", *SALE_SCHEMA
    )
    valid_rows, invalid_files = validate_files(records, "object_path")
    return FileValidationResult(
        valid_rows.withColumnsRenamed(LOAD_COLUMN_MAPPING).select(*SALES_FACT_SCHEMA),
        invalid_files,
    )


class SalesLoads:
    """Manages the sales table and ``<table>_loads``, a log of loaded uploads that avoids scanning the table.

    The log is derived from the table and synced at the start of each run, so an interruption cannot make them diverge.
    """

    def __init__(self, namespace: Namespace, table_name: str, landing: Landing):
        self.namespace = namespace
        self.table_name = table_name
        self.landing = landing
        self.sales = namespace.append_table(table_name, SALES_FACT_SCHEMA)

    def append_latest(self, receipts: DataFrame, again: bool = False) -> None:
        """Append the latest upload, if valid, of each new path in ``receipts``, or of every path if ``again`` is set.

        Uploads newer than their path's loaded upload are reported in ``corrected_workbooks`` as 'ignored' or 'reloaded'.
        """
        latest_loads = latest_per_key(
            self._loads(), ["object_path"], LANDING_SORT_COLUMNS
        )
        watermarks = latest_loads.selectExpr(
            "object_path", "struct(landed_at, file_id) AS held"
        )
        uploads = lookup_join(receipts, watermarks, ["object_path"], "left")
        status = F.lit("reloaded" if again else "ignored").alias("status")
        corrections = uploads.filter("struct(landed_at, file_id) > held").select(
            *UPLOAD_SCHEMA, status
        )
        self.namespace.report(
            "corrected_workbooks", corrections, known_empty=not self.sales.paths()
        )
        to_load = latest_per_key(
            (uploads if again else uploads.filter("held IS NULL")).drop("held"),
            ["object_path"],
            LANDING_SORT_COLUMNS,
        )
        valid_rows, invalid_files = validate_workbooks(self.landing, to_load)
        run_concurrently(
            self.namespace.spark,
            lambda: self.sales.append(valid_rows),
            lambda: self.namespace.report("unsound_workbooks", invalid_files),
        )

    def keep_latest_sound(self, receipts: DataFrame) -> None:
        """Atomically update the table to contain only the latest valid upload of each path in ``receipts``.

        Only directories containing a corrected path are rewritten. Validation results are stored in
        ``<table>_verdicts``, so no upload is parsed twice. ``corrected_workbooks`` reports every re-upload of a
        path as 'applied', 'superseded' by a later valid upload, or 'refused'.
        """
        validation_log = self.namespace.append_table(
            f"{self.table_name}_verdicts", {**UPLOAD_SCHEMA, "is_sound": "boolean"}
        )
        loads = self._loads()
        prior_results = (
            validation_log.read()
            .union(loads.selectExpr(*UPLOAD_SCHEMA, "true"))
            .distinct()
        )
        pending, metrics = checkpoint_with_metrics(
            lookup_join(receipts, prior_results, ["file_id"], "left_anti"),
            uploads="count(*)",
        )
        if not metrics["uploads"] and validation_log.has_batch(
            self.sales.version().number
        ):
            return
        valid_rows, invalid_files = validate_workbooks(self.landing, pending)
        new_results = lookup_join(
            pending, invalid_files.select("file_id", "problem"), ["file_id"], "left"
        )
        new_results = new_results.selectExpr(
            *UPLOAD_SCHEMA, "problem IS NULL AS is_sound"
        )
        uploads = _with_upload_status(prior_results.union(new_results))
        self._apply(
            lookup_join(
                uploads.filter("status = 'applied'"), pending, ["file_id"], "left_semi"
            ),
            loads,
            valid_rows,
        )
        run_concurrently(
            self.namespace.spark,
            lambda: self.namespace.report(
                "corrected_workbooks",
                uploads.filter("is_further").select(*UPLOAD_SCHEMA, "status"),
            ),
            lambda: self.namespace.report("unsound_workbooks", invalid_files),
            self._loads,
        )
        validation_log.append(new_results, batch_id=self.sales.version().number)

    def _apply(self, uploads: DataFrame, loads: DataFrame, new_rows: DataFrame) -> None:
        """Replace the stored rows for each path in ``uploads`` with that upload's rows from ``new_rows``."""
        applied = SizedLookup(
            uploads.selectExpr("object_path AS source_file", "file_id AS load_id")
        )
        superseded_loads = applied.join_onto(
            loads.withColumnsRenamed(LOAD_COLUMN_MAPPING), ["source_file"], "left_semi"
        )
        self.sales.restate(
            {
                version
                for (version,) in superseded_loads.select("sales_version")
                .distinct()
                .collect()
            },
            lambda stored_rows: applied.join_onto(
                stored_rows, ["source_file"], "left_anti"
            ),
            applied.join_onto(new_rows, ["load_id"], "left_semi"),
        )

    def _loads(self) -> DataFrame:
        load_log = self.namespace.append_table(
            f"{self.table_name}_loads", {**UPLOAD_SCHEMA, "sales_version": "bigint"}
        )
        if self.sales.paths():
            new_sales, batch_id = self.sales.unseen_by(load_log)
            upload_exprs = (
                f"{load_column} AS {upload_column}"
                for upload_column, load_column in LOAD_COLUMN_MAPPING.items()
            )
            load_log.append(
                new_sales.selectExpr(
                    *upload_exprs, "append_no AS sales_version"
                ).distinct(),
                batch_id,
            )
        return load_log.read()


def build_restatement_report(
    rollup: Rollup,
    sales_before: DataFrame,
    totals_before: DataFrame,
    sales_after: DataFrame,
    totals_after: DataFrame,
) -> DataFrame:
    """Return each stored group's units before and after corrections, with row counts from removed and added loads."""

    def count_unmatched_load_rows(
        sales: DataFrame, other_sales: DataFrame, alias: str
    ) -> DataFrame:
        unmatched_loads = sales.select("load_id").subtract(
            other_sales.select("load_id").distinct()
        )
        groups = group_sales(
            SizedLookup(unmatched_loads).join_onto(sales, ["load_id"], "left_semi"),
            [rollup],
        )
        return groups.selectExpr(*rollup.group_by, f"sale_rows AS {alias}")

    combined = (
        totals_before.selectExpr(
            *rollup.group_by, "true AS is_stored", "qtd_venda AS qtd_before"
        )
        .unionByName(
            totals_after.selectExpr(
                *rollup.group_by, "true AS is_stored", "qtd_venda AS qtd_after"
            ),
            True,
        )
        .unionByName(
            count_unmatched_load_rows(sales_before, sales_after, "removed_rows"), True
        )
        .unionByName(
            count_unmatched_load_rows(sales_after, sales_before, "added_rows"), True
        )
    )
    groups = combined.groupBy(*rollup.group_by).agg(
        F.expr("any(is_stored) AS is_stored"),
        *(F.expr(f"sum({name}) AS {name}") for name in ("qtd_before", "qtd_after")),
        *(
            F.expr(f"coalesce(sum({name}), 0) AS {name}")
            for name in ("removed_rows", "added_rows")
        ),
    )
    return groups.filter("is_stored").drop("is_stored")


def _with_upload_status(uploads: DataFrame) -> DataFrame:
    """Add each validated upload's ``status`` within its path, and flag re-uploads with ``is_further``."""
    ids_by_path = uploads.groupBy("object_path").agg(
        F.expr("min(struct(landed_at, file_id)).file_id AS first_id"),
        F.expr(
            "max(if(is_sound, struct(landed_at, file_id), NULL)).file_id AS standing_id"
        ),
    )
    status = "CASE WHEN NOT is_sound THEN 'refused' WHEN file_id = standing_id THEN 'applied' ELSE 'superseded' END"
    joined = lookup_join(uploads, ids_by_path, ["object_path"])
    return joined.selectExpr(
        *UPLOAD_SCHEMA, f"{status} AS status", "file_id <> first_id AS is_further"
    )
