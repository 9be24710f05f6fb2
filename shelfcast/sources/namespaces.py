"""A folder of stored tables, optionally registered in the Spark catalog."""

import logging
from collections.abc import Sequence
from typing import Self
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from shelfcast.schemas import Columns
from shelfcast.session import observe_metrics, make_scratch_path
from shelfcast.sources.appends import AppendTable, KeyedLog
from shelfcast.sources.folders import Folder
from shelfcast.sources.tables import CsvTable, StoredTable, Table, to_sql_literal

log = logging.getLogger(__name__)


class Namespace:
    """Opens the tables under one folder, creating missing tables and rejecting schema mismatches.

    If ``name`` is given, the namespace is also registered in the Spark catalog, and its unpartitioned
    tables can be queried as ``name.table``. The folder remains the source of truth: tables missing
    from the catalog are registered again the next time they are opened.
    """

    def __init__(self, spark: SparkSession, path: str, name: str | None = None):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.name = name
        if name:
            spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {_quote_identifier(name)} LOCATION {to_sql_literal(self.folder.path)}"
            )
            location = unquote(
                spark.catalog.getDatabase(_quote_identifier(name)).locationUri
            )
            if location != self.folder.path:
                raise ValueError(
                    f"namespace {name} is kept at {location}, not at {self.folder.path}"
                )

    @classmethod
    def scratch(cls, spark: SparkSession, purpose: str) -> Self:
        """Create an empty namespace in the cluster's shared scratch folder."""
        return cls(spark, make_scratch_path(spark, purpose))

    def table(
        self, name: str, columns: Columns, partition_by: Sequence[str] = ()
    ) -> Table:
        """Open or create a table to overwrite or merge into."""
        catalog_name = None if partition_by else self._catalog_name(name)
        return Table(
            self.spark, self.folder / name, columns, partition_by, catalog_name
        ).create_if_absent()

    def append_table(self, name: str, columns: Columns) -> AppendTable:
        """Open or create a table to append to."""
        table = AppendTable(
            self.spark,
            self.folder / name,
            columns,
            catalog_name=self._catalog_name(name),
        )
        return table.create_if_absent()

    def keyed_log(
        self, name: str, columns: Columns, key: Sequence[str], order_by: Sequence[str]
    ) -> KeyedLog:
        """Open or create an append-based upsert table, where each ``key`` resolves to its last row by ``order_by``."""
        return KeyedLog(
            self.spark, self.folder / name, columns, key, order_by
        ).create_if_absent()

    def csv_table(self, name: str, columns: Columns) -> CsvTable:
        """Open or create a table for CSV export."""
        return CsvTable(self.spark, self.folder / name, columns).create_if_absent()

    def read(self, name: str) -> DataFrame:
        """Read the current snapshot of a Parquet table or report."""
        return StoredTable.open(self.spark, self.folder / name).read()

    def has(self, name: str) -> bool:
        """Return whether a table or report with this name exists."""
        return StoredTable.find(self.spark, self.folder / name) is not None

    def report(
        self,
        name: str,
        findings: DataFrame,
        known_empty: bool = False,
        batch_id: int | None = None,
    ) -> None:
        """Overwrite table ``name`` with the latest run's rejected records, and log a warning if there are any.

        ``findings`` is not evaluated if ``known_empty`` is set or this ``batch_id`` has already been reported.
        """
        table = Table(
            self.spark, self.folder / name, dict(findings.dtypes)
        ).create_if_absent()
        if known_empty:
            table.clear()
        elif batch_id is None or not table.has_batch(batch_id):
            findings, observation = observe_metrics(findings, findings="count(*)")
            table.replace(findings, batch_id)
            if count := observation.get["findings"]:
                log.warning(
                    "%s: %d, listed in %s",
                    name.replace("_", " "),
                    count,
                    table.folder.path,
                )

    def _catalog_name(self, table: str) -> str | None:
        return (
            f"{_quote_identifier(self.name)}.{_quote_identifier(table)}"
            if self.name
            else None
        )


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"
