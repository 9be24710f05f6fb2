"""Incrementally load each key's latest complete list: a usable search response or a show's complete crawl.

Each response is validated once after it lands, and only its metadata is stored. Lists are selected from
that metadata, and items are read only for keys whose selection has changed.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.crawls import (
    CRAWL_KEY,
    CRAWL_STATUS_SCHEMA,
    summarize_crawl_urls,
    crawl_status,
)
from shelfcast.operators.keyed import SizedLookup, latest_per_key, lookup_join
from shelfcast.plans.episode_files import EpisodeFileStore
from shelfcast.schemas import EPISODE_SCHEMA, SHOW, Columns
from shelfcast.session import checkpoint, run_concurrently
from shelfcast.sources.landing import Landing
from shelfcast.sources.namespaces import Namespace
from shelfcast.sources.replies import (
    parse_pages,
    parse_searches,
    present_fields,
    explode_typed_items,
    vanished_fields,
)
from shelfcast.sources.tables import Table

FOUND_SHOW_SCHEMA = {"search_text": "string", "result_rank": "bigint", **SHOW}
CRAWLED_EPISODE_SCHEMA = {
    "show_id": "string",
    "crawl_id": "bigint",
    "page_id": "bigint",
    "item_no": "bigint",
    **EPISODE_SCHEMA,
}
REPLY_METADATA_SCHEMA = {
    "usable": "boolean",
    "item_count": "bigint",
    "link": "string",
    "total": "bigint",
    "status": "bigint",
    "present_fields": "int",
}
SOURCE_SCHEMA = {
    "source_key": "string",
    "action": "string",
    "old_list_id": "bigint",
    "list_id": "bigint",
    "usable_pages": "bigint",
    "exported_to": "string",
    "is_due": "boolean",
}
ACTION_SQL = """CASE
    WHEN list_id IS NULL THEN 'waiting'
    WHEN old.list_id IS NULL THEN 'new'
    WHEN list_id = old.list_id AND usable_pages = old.usable_pages THEN 'kept'
    ELSE 'replaced'
END"""


class ListLoader(ABC):
    """Base class for the catalog job's show and episode loaders.

    ``<table>_sources`` records the latest run's action for each key: 'waiting' (for a complete list), 'new', 'kept'
    or 'replaced'. It is written before the target table, which records the sources version it has applied, so an
    interrupted run is completed first. Lists in which a declared field is missing from every item are reported
    in ``<table>_vanished_fields`` and are never selected if ``reject_missing_fields`` is set.
    """

    key: str
    list_id: str
    fields: Columns
    columns: Columns
    parse: Callable[[DataFrame], DataFrame]
    unusable_report: str
    bad_items_report: str
    texts: tuple[str, ...] = ()
    exported_to: str | None = None

    def __init__(
        self,
        namespace: Namespace,
        landing: Landing,
        table_name: str,
        reject_missing_fields: bool = False,
    ):
        self.namespace = namespace
        self.landing = landing
        self.table_name = table_name
        self.refuse_vanished = reject_missing_fields
        self.table = namespace.table(table_name, self.columns)
        self.facts = namespace.append_table(
            f"{table_name}_replies", landing.kind.receipt | REPLY_METADATA_SCHEMA
        )
        self.sources = namespace.table(f"{table_name}_sources", SOURCE_SCHEMA)

    def load(self) -> Table:
        """Update the table from the landed responses."""
        self._follow_sources()
        last_version = self.facts.version().number
        response_id_col = self.landing.kind.id_column
        new_receipts = lookup_join(
            self.landing.receipts(), self.facts.read(), [response_id_col], "left_anti"
        )
        responses = self.parse(self.landing.read(new_receipts)).withColumn(
            "present_fields", present_fields(self.fields)
        )
        self.facts.append(responses.drop("items"))
        list_status = checkpoint(self._judged(self.facts.read()))
        self.sources.replace(self._chosen(list_status))
        missing_fields = (
            self._lists(list_status)
            .filter("vanished_fields IS NOT NULL")
            .drop("last_fetched_at", "usable_pages")
        )
        run_concurrently(
            self.namespace.spark,
            self._follow_sources,
            lambda: self.namespace.report(
                f"{self.table_name}_vanished_fields", missing_fields
            ),
            lambda: self._report_failures(list_status, last_version),
        )
        return self.table

    def account(self) -> DataFrame:
        """Return each complete list's status ('loaded', 'superseded' or 'refused'), item count and stored row count."""
        counts = self.table.read().groupBy(F.col(self.key).alias("source_key")).count()
        loaded = (
            self.sources.read()
            .select("source_key", "list_id", "action")
            .join(counts, "source_key", "left")
        )
        status_sql = "CASE WHEN is_refused THEN 'refused' WHEN action IS NULL THEN 'superseded' ELSE 'loaded' END"
        complete_lists = self._lists(self._judged(self.facts.read()))
        return complete_lists.join(loaded, ["source_key", "list_id"], "left").select(
            F.lit(self.table_name).alias("table_name"),
            "source_key",
            "list_id",
            "item_count",
            "vanished_fields",
            F.expr(f"{status_sql} AS status"),
            F.expr("coalesce(count, 0) AS stored_rows"),
        )

    def changes(self, old_rows: DataFrame) -> DataFrame:
        """Return each key's latest action and its row counts in the table and in the earlier snapshot ``old_rows``."""
        log = self.sources.read().selectExpr(
            f"source_key AS {self.key}",
            "action",
            f"old_list_id AS old_{self.list_id}",
            f"list_id AS {self.list_id}",
        )
        for name, df in {
            "old_rows": old_rows,
            "stored_rows": self.table.read(),
        }.items():
            log = log.join(
                df.groupBy(self.key).agg(F.count("*").alias(name)), self.key, "left"
            ).fillna({name: 0})
        return log

    @abstractmethod
    def _judged(self, metadata: DataFrame) -> DataFrame:
        """Return ``is_complete``, ``last_fetched_at``, ``usable_pages``, ``item_count`` and ``present_fields`` per list."""

    @abstractmethod
    def _export(
        self, pending_keys: DataFrame, items: DataFrame, rows: DataFrame, batch_id: int
    ) -> None:
        """Write the CSV export, given the table's new ``rows`` and the valid ``items`` of ``pending_keys``."""

    def _lists(self, list_status: DataFrame) -> DataFrame:
        missing_fields = vanished_fields(self.fields)
        return list_status.filter("is_complete").select(
            F.col(self.key).alias("source_key"),
            F.col(self.list_id).alias("list_id"),
            "last_fetched_at",
            "usable_pages",
            "item_count",
            missing_fields.alias("vanished_fields"),
            (missing_fields.isNotNull() & F.lit(self.refuse_vanished)).alias(
                "is_refused"
            ),
        )

    def _chosen(self, list_status: DataFrame) -> DataFrame:
        """Select each key's latest eligible list and flag the keys that need reloading.

        Responses are append-only, so a list is unchanged if its count of usable responses is unchanged.
        """
        keys = list_status.select(F.col(self.key).alias("source_key"))
        candidates = (
            self._lists(list_status)
            .filter("NOT is_refused")
            .unionByName(keys, allowMissingColumns=True)
        )
        selected = latest_per_key(
            candidates, ["source_key"], ["last_fetched_at", "list_id"]
        )
        previous = self.sources.read().selectExpr(
            "source_key", "struct(list_id, usable_pages, exported_to) AS old"
        )
        is_unchanged = " AND ".join(
            f"{name} <=> old.{name}"
            for name in ("list_id", "usable_pages", "exported_to")
        )
        exported_to = F.lit(self.exported_to).cast("string")
        joined = selected.join(previous, "source_key", "left").withColumn(
            "exported_to", exported_to
        )
        needs_reload = (
            f"coalesce(list_id, old.list_id) IS NOT NULL AND NOT ({is_unchanged})"
        )
        derived_columns = {
            "action": ACTION_SQL,
            "old_list_id": "old.list_id",
            "is_due": needs_reload,
        }
        return joined.selectExpr(
            *(f"{derived_columns.get(name, name)} AS {name}" for name in SOURCE_SCHEMA)
        )

    def _sources_by_own_names(self) -> DataFrame:
        return self.sources.read().withColumnsRenamed(
            {"source_key": self.key, "list_id": self.list_id}
        )

    def _follow_sources(self) -> None:
        """Replace the pending keys' rows unless already applied. The table is committed last, atomically."""
        batch_id = self.sources.version().number
        response_id_col = self.landing.kind.id_column
        if not batch_id or self.table.has_batch(batch_id):
            return
        pending_keys = (
            self._sources_by_own_names().filter("is_due").select(self.key, self.list_id)
        )
        pending = SizedLookup(pending_keys, keys="count(*)")
        if not pending.metrics["keys"] and self.namespace.has(self.bad_items_report):
            return
        usable = self.facts.read().filter("usable").select(*self.landing.kind.receipt)
        responses = self.parse(
            self.landing.read(
                pending.join_onto(usable, [self.key, self.list_id], "left_semi")
            )
        )
        response_columns = dict.fromkeys(
            [self.key, self.list_id, response_id_col, "fetched_at", "items"]
        )
        items = checkpoint(
            explode_typed_items(
                responses.select(*response_columns), self.fields, self.texts
            )
        )

        def union_with_unchanged(new_rows: DataFrame, table_name: str) -> DataFrame:
            if not self.namespace.has(table_name):
                return new_rows
            return new_rows.unionByName(
                pending.join_onto(
                    self.namespace.read(table_name), [self.key], "left_anti"
                )
            )

        valid = items.filter("is_good").withColumn("result_rank", F.col("item_no"))
        rows = union_with_unchanged(valid.select(*self.columns), self.table_name)
        invalid = union_with_unchanged(
            items.filter("NOT is_good").select(self.key, response_id_col, "item_no"),
            self.bad_items_report,
        )
        draft, *_ = run_concurrently(
            self.namespace.spark,
            lambda: self.table.draft(rows, batch_id=batch_id),
            lambda: self.namespace.report(self.bad_items_report, invalid),
            lambda: self._export(pending.rows, valid, rows, batch_id),
        )
        draft.publish()

    def _report_failures(self, list_status: DataFrame, last_version: int) -> None:
        """Report unusable responses that were appended after ``last_version`` or belong to a selected list."""
        selected = self._sources_by_own_names().select(self.key, self.list_id, "action")
        failed = self.facts.read_after(0, numbered=True).filter("NOT usable")
        current = lookup_join(failed, selected, [self.key, self.list_id], "left")
        current = current.filter(f"append_no > {last_version} OR action IS NOT NULL")
        self.namespace.report(
            self.unusable_report,
            current.select(*self.landing.kind.described_by, "status"),
        )


class ShowLoader(ListLoader):
    """Loads the shows table and its ``<table>_csv`` export from each search's latest usable response."""

    key, list_id, fields, columns = "search_text", "reply_id", SHOW, FOUND_SHOW_SCHEMA
    unusable_report, bad_items_report = "unusable_searches", "bad_show_items"
    parse = staticmethod(parse_searches)

    def _judged(self, metadata: DataFrame) -> DataFrame:
        return metadata.selectExpr(
            "*",
            "usable AS is_complete",
            "fetched_at AS last_fetched_at",
            "1L AS usable_pages",
        )

    def _export(
        self, pending_keys: DataFrame, items: DataFrame, rows: DataFrame, batch_id: int
    ) -> None:
        self.namespace.csv_table(f"{self.table_name}_csv", FOUND_SHOW_SCHEMA).replace(
            rows, batch_id
        )


class EpisodeLoader(ListLoader):
    """Loads the episodes table and any staged ``files`` from the usable pages of each show's latest complete crawl."""

    key, list_id, fields, columns = (
        "show_id",
        "crawl_id",
        EPISODE_SCHEMA,
        CRAWLED_EPISODE_SCHEMA,
    )
    unusable_report, bad_items_report = "unusable_pages", "bad_episode_items"
    parse = staticmethod(parse_pages)

    def __init__(
        self,
        namespace: Namespace,
        landing: Landing,
        table_name: str,
        reject_missing_fields: bool = False,
        files: EpisodeFileStore | None = None,
    ):
        super().__init__(namespace, landing, table_name, reject_missing_fields)
        self.files = files
        if files:
            self.texts = ("release_date",)
            self.exported_to = files.staging.folder.path

    def _judged(self, metadata: DataFrame) -> DataFrame:
        field_masks = metadata.groupBy(*CRAWL_KEY).agg(
            F.bit_or("present_fields").alias("present_fields")
        )
        return crawl_status(summarize_crawl_urls(metadata)).join(field_masks, CRAWL_KEY)

    def _export(
        self, pending_keys: DataFrame, items: DataFrame, rows: DataFrame, batch_id: int
    ) -> None:
        if self.files:
            self.files.write(pending_keys, items, batch_id)

    def _report_failures(self, list_status: DataFrame, last_version: int) -> None:
        super()._report_failures(list_status, last_version)
        self.namespace.report(
            "incomplete_crawls",
            list_status.filter("NOT is_complete").select(*CRAWL_STATUS_SCHEMA),
        )
