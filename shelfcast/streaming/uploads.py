"""Streaming jobs that monitor the landing zone for sales workbooks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.deliveries import expected_paths
from shelfcast.operators.keyed import lookup_join
from shelfcast.plans.workbook_loads import UPLOADED_SALE_SCHEMA
from shelfcast.session import checkpoint, run_concurrently
from shelfcast.sources.namespaces import Namespace
from shelfcast.sources.sales_files import validate_files
from shelfcast.sources.workbooks import parse_workbook_records
from shelfcast.streaming.jobs import StreamJob, stream_updated_key_history

INVALID_UPLOAD_SCHEMA = {
    "file_id": "bigint",
    "record_no": "bigint",
    "problem": "string",
}
DELIVERY_STATUS_SCHEMA = {
    "delivery_id": "bigint",
    "landed_paths": "bigint",
    "first_arrival_at": "timestamp_ntz",
    "ready_at": "timestamp_ntz",
    "batch_id": "bigint",
}
DELIVERY_RELEASE_SCHEMA = {"delivery_id": "bigint", "batch_id": "bigint"}


class WorkbookStream(StreamJob):
    """Append each valid upload from ``Landing.watch`` in full and exactly once, and quarantine invalid ones.

    Uploads are identified by id, so a path that is uploaded twice is loaded twice.
    """

    name = "workbooks"

    def __init__(self, namespace: Namespace):
        super().__init__(namespace)
        self.sales = namespace.append_table("streamed_sales", UPLOADED_SALE_SCHEMA)
        self.unsound = namespace.append_table("unsound_uploads", INVALID_UPLOAD_SCHEMA)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        records_df = parse_workbook_records(batch_df).select(
            *UPLOADED_SALE_SCHEMA, "record_no", "problem"
        )
        valid_df, invalid_df = validate_files(records_df)
        run_concurrently(
            self.spark,
            lambda: self.sales.append(valid_df.select(*UPLOADED_SALE_SCHEMA), batch_id),
            lambda: self.unsound.append(invalid_df, batch_id),
        )


class DeliveryGateStream(StreamJob):
    """Append each delivery to ``released_deliveries`` once, in the batch where its last expected path arrives.

    The job reads ``Landing.watch_receipts`` without opening any workbooks. Each delivery's uploads are kept in the
    state store, and a batch evaluates only the affected deliveries, so a delivery must be listed in ``expected_files``
    before its uploads land.
    """

    name = "delivery_gate"
    remembered: tuple[str, ...] = ("object_path", "landed_at")

    def __init__(self, namespace: Namespace, expected_files: DataFrame):
        super().__init__(namespace)
        self.expected = expected_paths(expected_files)
        self.statuses = namespace.keyed_log(
            "delivery_statuses", DELIVERY_STATUS_SCHEMA, ["delivery_id"], ["batch_id"]
        )
        self.releases = namespace.append_table(
            "released_deliveries", DELIVERY_RELEASE_SCHEMA
        )

    def changes(self, stream_df: DataFrame) -> DataFrame:
        """Emit all uploads for the affected deliveries, with the ``expected_paths`` count and ``is_shared`` path flag."""
        shared_flags_df = self.expected.groupBy("object_path").agg(
            F.expr("count(*) > 1 AS is_shared")
        )
        manifest_df = lookup_join(
            lookup_join(self.expected, self._sizes(), ["delivery_id"]),
            shared_flags_df,
            ["object_path"],
        )
        uploads_df = stream_df.select(*self.remembered).join(
            checkpoint(manifest_df), "object_path"
        )
        return stream_updated_key_history(uploads_df, ["delivery_id"])

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # State only advances if the batch is evaluated, so materialize it even on a replay that all tables skip.
        uploads_df = checkpoint(batch_df)
        deliveries_df = checkpoint(
            _judged(uploads_df).selectExpr("*", f"{batch_id}L AS batch_id")
        )
        run_concurrently(
            self.spark,
            lambda: self.statuses.append(
                deliveries_df.select(*DELIVERY_STATUS_SCHEMA), batch_id
            ),
            lambda: self.releases.append(
                deliveries_df.filter("is_released_now").select(
                    *DELIVERY_RELEASE_SCHEMA
                ),
                batch_id,
            ),
            lambda: self.on_judged(uploads_df, deliveries_df, batch_id),
        )

    def on_judged(
        self, uploads_df: DataFrame, deliveries_df: DataFrame, batch_id: int
    ) -> None:
        """Hook for subclasses to process the affected deliveries and their uploads. Does nothing by default."""

    def status(self) -> DataFrame:
        """Return one row per expected delivery, with its landed path count and the time it became ready."""
        statuses_df = self.statuses.read().drop("batch_id")
        return (
            self._sizes()
            .join(statuses_df, "delivery_id", "left")
            .fillna({"landed_paths": 0})
        )

    def _sizes(self) -> DataFrame:
        return self.expected.groupBy("delivery_id").agg(
            F.count("*").alias("expected_paths")
        )


def _judged(uploads_df: DataFrame) -> DataFrame:
    """Compute each delivery's status, setting ``is_released_now`` if it is complete and any path has only new uploads."""
    paths_df = uploads_df.groupBy("delivery_id", "expected_paths", "object_path").agg(
        F.min("landed_at").alias("landed_at"), F.bool_and("is_new").alias("is_new")
    )
    return paths_df.groupBy("delivery_id").agg(
        F.expr("count(*) AS landed_paths"),
        F.expr("min(landed_at) AS first_arrival_at"),
        F.expr("if(count(*) = max(expected_paths), max(landed_at), NULL) AS ready_at"),
        F.expr("count(*) = max(expected_paths) AND any(is_new) AS is_released_now"),
    )
