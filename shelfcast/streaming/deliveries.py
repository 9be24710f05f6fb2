"""Streaming sales job that loads each delivery and updates the totals as soon as the delivery is complete."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.keyed import latest_per_key, lookup_join
from shelfcast.plans.sales_loads import LANDING_SORT_COLUMNS, validate_workbooks
from shelfcast.schemas import SALES_FACT_SCHEMA, UPLOAD_SCHEMA
from shelfcast.session import checkpoint, run_concurrently
from shelfcast.sources.landing import WORKBOOKS, Landing
from shelfcast.sources.namespaces import Namespace
from shelfcast.streaming.sales import RollupStream
from shelfcast.streaming.uploads import INVALID_UPLOAD_SCHEMA, DeliveryGateStream

LATE_UPLOAD_SCHEMA = {**UPLOAD_SCHEMA, "released_at": "timestamp_ntz"}
PROCESSED_PATH_SCHEMA = {"object_path": "string", "batch_id": "bigint"}


class DeliveryStream(DeliveryGateStream):
    """Check readiness, load sales and update totals in one restartable job over a landing zone's receipts.

    Each path is loaded once, when the first of its deliveries is released, using its latest upload as of that time.
    A valid workbook is loaded in full; otherwise the path is never loaded. Uploads are assumed to arrive in timestamp
    order. In addition to the readiness tables, ``sales_fact`` and the ``RollupStream`` tables, the job maintains
    ``unsound_workbooks`` and ``late_uploads`` (uploads that arrived after their path was released). It writes the
    ``waiting_deliveries`` report after every ``catch_up``.
    """

    name = "deliveries"
    remembered = tuple(WORKBOOKS.receipt)

    def __init__(
        self, namespace: Namespace, expected_files: DataFrame, landing: Landing
    ):
        super().__init__(namespace, expected_files)
        self.namespace, self.landing = namespace, landing
        self.sales = namespace.append_table("sales_fact", SALES_FACT_SCHEMA)
        self.unsound = namespace.append_table(
            "unsound_workbooks", {**INVALID_UPLOAD_SCHEMA, "object_path": "string"}
        )
        self.late = namespace.append_table("late_uploads", LATE_UPLOAD_SCHEMA)
        self.settled = namespace.append_table(
            "settled_shared_paths", PROCESSED_PATH_SCHEMA
        )
        self.totals = RollupStream(namespace)

    def catch_up(self, stream_df: DataFrame | None = None) -> None:
        """Process the uploads that have landed since the last run. This is a no-op if there are none."""
        super().catch_up(
            self.landing.watch_receipts() if stream_df is None else stream_df
        )
        pending_df = self.status().filter("ready_at IS NULL").drop("ready_at")
        self.namespace.report(
            "waiting_deliveries", pending_df, batch_id=self.statuses.version().number
        )

    def on_judged(
        self, uploads_df: DataFrame, deliveries_df: DataFrame, batch_id: int
    ) -> None:
        matched_df = lookup_join(
            uploads_df, deliveries_df.filter("ready_at IS NOT NULL"), ["delivery_id"]
        )
        ready_df = checkpoint(
            matched_df.groupBy(*self.remembered, "is_shared", "is_new").agg(
                F.min("ready_at").alias("released_at"),
                F.bool_and("is_released_now").alias("is_due"),
            )
        )
        # A shared path may already have been released by a delivery that is not in this batch.
        processed_paths_df = self.settled.read().filter(f"batch_id < {batch_id}")
        on_time_df = latest_per_key(
            ready_df.filter("is_due AND landed_at <= released_at"),
            ["object_path"],
            LANDING_SORT_COLUMNS,
        )
        to_load_df = lookup_join(
            on_time_df, processed_paths_df, ["object_path"], "left_anti"
        )
        shared_paths_df = to_load_df.filter("is_shared").selectExpr(
            "object_path", f"{batch_id}L AS batch_id"
        )
        run_concurrently(
            self.spark,
            lambda: self._load(to_load_df.select(*self.remembered), batch_id),
            lambda: self.settled.append(shared_paths_df, batch_id),
            lambda: self.late.append(
                ready_df.filter("is_new AND landed_at > released_at").select(
                    *LATE_UPLOAD_SCHEMA
                ),
                batch_id,
            ),
        )

    def _load(self, receipts_df: DataFrame, batch_id: int) -> None:
        """Load valid workbooks, quarantine invalid ones and update the totals.

        A replayed batch selects the same workbooks, so it can finish updating the totals after an interruption.
        """
        valid_df, invalid_df = validate_workbooks(self.landing, receipts_df)
        run_concurrently(
            self.spark,
            lambda: self.sales.append(valid_df, batch_id),
            lambda: self.unsound.append(invalid_df, batch_id),
        )
        self.totals.apply(valid_df, batch_id)
