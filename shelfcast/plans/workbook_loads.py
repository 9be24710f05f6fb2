"""Load workbooks without delivery validation, either once per path or by salvaging their valid rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.aggregates import units
from shelfcast.operators.keyed import SizedLookup, earliest, lookup_join
from shelfcast.schemas import SALE_SCHEMA, UPLOAD_SCHEMA
from shelfcast.session import checkpoint
from shelfcast.sources.namespaces import Namespace
from shelfcast.sources.workbooks import parse_workbook_records

UPLOADED_SALE_SCHEMA = {"file_id": "bigint", "sheet_row": "bigint", **SALE_SCHEMA}
PROCESSED_UPLOAD_SCHEMA = {
    "file_id": "bigint",
    "object_path": "string",
    "status": "string",
}


class WorkbookLoader:
    """Appends each path's earliest valid upload exactly once and logs the status of every upload.

    An upload is 'loaded', 'refused' as invalid, or 'skipped' because its path is already loaded. Each log
    entry records the sales table version it covers. If a run is interrupted between appending and logging,
    the next run only needs to scan the latest appends to find the unlogged uploads.
    """

    def __init__(self, namespace: Namespace):
        self.sales = namespace.append_table("uploaded_sales", UPLOADED_SALE_SCHEMA)
        self.handled = namespace.append_table(
            "handled_uploads", PROCESSED_UPLOAD_SCHEMA
        )

    def run(self, uploads: DataFrame) -> None:
        """Process the ``uploads`` that have not been logged yet."""
        outcomes = self.append_new(uploads)
        if outcomes is not None:
            self.handled.append(outcomes, batch_id=self.sales.version().number)

    def append_new(self, uploads: DataFrame) -> DataFrame | None:
        """Perform the append phase of ``run`` and return the outcomes to log, or None if there are no new uploads."""
        processed = self.handled.read()
        unprocessed = lookup_join(
            uploads.select(*UPLOAD_SCHEMA), processed, ["file_id"], "left_anti"
        )
        pending = SizedLookup(unprocessed, uploads="count(*)")
        if not pending.metrics["uploads"]:
            return None
        workbooks = pending.join_onto(
            uploads.select("file_id", "file_bytes"), ["file_id"], "left_semi"
        )
        records = checkpoint(
            parse_workbook_records(workbooks).select(*UPLOADED_SALE_SCHEMA, "problem")
        )
        outcomes = checkpoint(self._outcomes(pending.rows, records, processed))
        to_load = SizedLookup(
            outcomes.filter("status = 'loaded' AND is_new").select("file_id")
        )
        new_rows = to_load.join_onto(
            records.filter("sheet_row IS NOT NULL"), ["file_id"], "left_semi"
        )
        self.sales.append(new_rows.drop("problem"))
        return outcomes.drop("is_new")

    def account(self) -> DataFrame:
        """Return every processed upload with its row count and units in the sales table."""
        file_totals = (
            self.sales.read()
            .groupBy("file_id")
            .agg(F.count("*").alias("stored_rows"), units())
        )
        return (
            self.handled.read()
            .join(file_totals, "file_id", "left")
            .fillna({"stored_rows": 0})
        )

    def _outcomes(
        self, pending: DataFrame, records: DataFrame, processed: DataFrame
    ) -> DataFrame:
        """Return each pending upload's ``status`` and ``is_new`` flag, which is false if its rows are already stored."""
        unlogged_sales, _ = self.sales.unseen_by(self.handled)
        row_flags = records.selectExpr(
            "file_id", "problem IS NULL AS is_sound", "true AS is_new"
        ).union(unlogged_sales.selectExpr("file_id", "true", "false"))
        file_flags = row_flags.groupBy("file_id").agg(
            *(F.bool_and(name).alias(name) for name in ("is_sound", "is_new"))
        )
        uploads = pending.join(file_flags, "file_id")
        # For each path, prefer the upload logged as loaded, then one whose rows are already stored, then the earliest.
        candidates = uploads.filter("is_sound").selectExpr(
            *UPLOAD_SCHEMA, "if(is_new, 3, 2) AS precedence"
        )
        logged_loads = processed.filter("status = 'loaded'").selectExpr(
            "file_id", "object_path", "1 AS precedence"
        )
        candidates = candidates.unionByName(logged_loads, allowMissingColumns=True)
        selected = earliest(
            candidates, ["object_path"], ["precedence", "landed_at", "file_id"]
        )
        joined = lookup_join(
            uploads,
            selected.selectExpr("object_path", "file_id AS owner"),
            ["object_path"],
            "left",
        )
        status = "CASE WHEN NOT is_sound THEN 'refused' WHEN file_id = owner THEN 'loaded' ELSE 'skipped' END"
        return joined.selectExpr(
            "file_id", "object_path", f"{status} AS status", "is_new"
        )


def salvage_rows(namespace: Namespace, uploads: DataFrame) -> DataFrame:
    """Return the valid rows of every readable upload, including uploads that a strict load would reject.

    Invalid rows are quarantined in ``bad_workbook_rows`` with their file id, sheet row and raw values.
    """
    records = parse_workbook_records(uploads.select("file_id", "file_bytes"))
    data_rows = records.filter("size(header_faults) = 0 AND sheet_row IS NOT NULL")
    parsed_rows = checkpoint(
        data_rows.selectExpr(
            *UPLOADED_SALE_SCHEMA, "problem", "if(problem IS NULL, NULL, raw) AS raw"
        )
    )
    invalid_rows = parsed_rows.filter("problem IS NOT NULL").select(
        "file_id", "sheet_row", "problem", "raw.*"
    )
    namespace.report("bad_workbook_rows", invalid_rows)
    return parsed_rows.filter("problem IS NULL").select(*UPLOADED_SALE_SCHEMA)
