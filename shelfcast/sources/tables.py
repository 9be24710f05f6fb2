"""Tables on plain Parquet with schema enforcement and atomic commits.

Spark cannot merge into a Parquet folder or overwrite one that it is reading, and a failure during an
overwrite loses the table. Each change is therefore written to a new subfolder and committed with a small,
numbered manifest that lists the table's subfolders. A failure before the commit leaves the previous version
intact. Data files are never deleted, so concurrent readers are unaffected. A table supports one writer at a time.
"""

import json
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import reduce
from typing import Self

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from shelfcast.schemas import Columns, to_ddl, require_columns
from shelfcast.session import unique_name
from shelfcast.sources.folders import Folder

NO_BATCH = -1


class MissingTableError(LookupError):
    """Raised when a required table does not exist."""


@dataclass(frozen=True)
class Version:
    """The manifest of one table version. ``last_batch`` is the highest batch id committed so far.

    For append tables, it also records each folder's ``contents`` and the last version that removed rows.
    """

    number: int
    columns: dict[str, str]
    partition_by: list[str]
    folders: list[str]
    last_batch: int
    contents: dict[str, list[int]] = field(default_factory=dict)
    last_removal: int = 0

    @staticmethod
    def file_name(number: int) -> str:
        """Return the manifest file name for a version number."""
        return f"_version_{number:09d}.json"

    @classmethod
    def load(cls, folder: Folder, number: int) -> Self:
        """Load the given version of the table in ``folder``."""
        return cls(**json.loads(folder.read_text(cls.file_name(number))))

    @classmethod
    def newest(cls, folder: Folder, last_known: Self | None = None) -> Self | None:
        """The current version, or None if there is no table.

        Versions are numbered without gaps, so the last is found from a ``known`` one in a few probes, not by a listing.
        """

        def is_missing(number: int) -> bool:
            return not folder.has(cls.file_name(number))

        start = last_known.number + 1 if last_known else 0
        stride = 1
        if is_missing(start):
            return last_known
        while not is_missing(start + stride):
            start, stride = start + stride, 2 * stride
        return cls.load(
            folder,
            start + bisect_left(range(start + 1, start + stride), True, key=is_missing),
        )


class StoredTable:
    """Base class for creating and reading tables. Subclasses add write operations."""

    file_format = "parquet"
    file_options: dict[str, str] = {}

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Columns,
        partition_by: Sequence[str] = (),
        catalog_name: str | None = None,
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.columns = dict(columns)
        self.partition_by = list(partition_by)
        self.catalog_name = catalog_name
        self._known: Version | None = None

    @classmethod
    def find(cls, spark: SparkSession, path: str) -> Self | None:
        """Return the table at ``path`` with its stored schema, or None if it does not exist."""
        version = Version.newest(Folder(spark, path))
        return (
            cls(spark, path, version.columns, version.partition_by) if version else None
        )

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Self:
        """Like ``find``, but raise ``MissingTableError`` if the table does not exist."""
        if table := cls.find(spark, path):
            return table
        raise MissingTableError(f"there is no table at {path}")

    def create_if_absent(self) -> Self:
        """Create an empty table, or validate the schema and partitioning of the existing one."""
        version = self._known = Version.newest(self.folder)
        if version is None:
            self._publish(Version(0, self.columns, self.partition_by, [], NO_BATCH))
        else:
            require_columns(version.columns, self.columns, f"table {self.folder.path}")
            if version.partition_by != self.partition_by:
                raise ValueError(
                    f"table {self.folder.path} is partitioned by {version.partition_by}"
                )
            self._show_in_catalog(version, None)
        return self

    def version(self) -> Version:
        """Read the table's current version from storage."""
        version = self._known = Version.newest(self.folder, self._known)
        if version is None:
            raise MissingTableError(f"there is no table at {self.folder.path}")
        return version

    def has_batch(self, batch_id: int) -> bool:
        """Return whether this batch id, or a later one, has been committed."""
        return batch_id <= self.version().last_batch

    def paths(self) -> list[str]:
        """Return the data folders of the current version, for external readers."""
        return [self.folder / name for name in self.version().folders]

    def unused_paths(self) -> list[str]:
        """Return folders of superseded or uncommitted writes. A retention job may delete them while no job runs."""
        referenced = {name.partition("/")[0] for name in self.version().folders}
        return [
            self.folder / name
            for name in self.folder.find("rows_*")
            if name not in referenced
        ]

    def read(self) -> DataFrame:
        """Read the current snapshot. Later commits do not affect the returned DataFrame."""
        return self._read(self.version().folders)

    def _reader(self) -> DataFrameReader:
        return (
            self.spark.read.format(self.file_format)
            .options(**self.file_options)
            .schema(to_ddl(self.columns))
        )

    def _read(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            nulls = ", ".join(
                f"CAST(NULL AS {sql_type}) AS `{name}`"
                for name, sql_type in self.columns.items()
            )
            return self.spark.sql(f"SELECT {nulls} WHERE false")
        if not self.partition_by:
            return self._reader().load([self.folder / name for name in folders])
        paths_by_base = defaultdict(list)
        for name in folders:
            paths_by_base[self.folder / name.partition("/")[0]].append(
                self.folder / name
            )
        dfs = [
            self._reader().option("basePath", base_path).load(paths)
            for base_path, paths in paths_by_base.items()
        ]
        return reduce(DataFrame.unionByName, dfs).select(*self.columns)

    def _conformed(self, rows: DataFrame) -> DataFrame:
        require_columns(dict(rows.dtypes), self.columns, f"rows for {self.folder.path}")
        return (
            rows if rows.columns == list(self.columns) else rows.select(*self.columns)
        )

    def _change(
        self, batch_id: int | None, update: Callable[[Version], Version]
    ) -> None:
        """Apply ``update`` to a copy of the current version and commit it as the next, skipping replayed batches."""
        current = self.version()
        if batch_id is None or batch_id > current.last_batch:
            last_batch = current.last_batch if batch_id is None else batch_id
            self._publish(
                update(
                    replace(current, number=current.number + 1, last_batch=last_batch)
                ),
                current,
            )

    def _publish(self, version: Version, previous: Version | None = None) -> None:
        self.folder.write_new(
            Version.file_name(version.number), json.dumps(asdict(version))
        )
        self._known = version
        self._show_in_catalog(version, previous)

    def _show_in_catalog(self, version: Version, previous: Version | None) -> None:
        if self.catalog_name:
            for statement in self._catalog_statements(version, previous):
                self.spark.sql(statement)

    def _catalog_statements(
        self, version: Version, previous: Version | None
    ) -> Iterable[str]:
        """Return SQL statements that update the catalog table from ``previous`` (None if unknown) to ``version``."""
        raise NotImplementedError


@dataclass(frozen=True)
class StagedWrite:
    """An uncommitted write. ``read`` returns the staged rows and ``publish`` commits them to the table."""

    read: Callable[[], DataFrame]
    publish: Callable[[], None]


class Table(StoredTable):
    """A table that supports full and per-partition overwrites.

    A write with a ``batch_id`` is skipped if that batch has already been committed.
    """

    def replace(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Overwrite the table with ``rows``, which may be derived from the table itself."""
        self._point_to(batch_id, lambda _: [self._write(self.clustered(rows))])

    def replace_partitions(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Overwrite the partitions present in ``rows``, leaving the files of other partitions untouched.

        An unpartitioned table is treated as a single partition.
        """
        self._point_to(
            batch_id,
            lambda folders: self._overlay(folders, self._write(self.clustered(rows))),
        )

    def clear(self) -> None:
        """Truncate the table."""
        if self.version().folders:
            self._point_to(None, lambda _: [])

    def clustered(self, rows: DataFrame) -> DataFrame:
        """Rebalance ``rows`` to write few files per partition while still splitting large partitions across tasks."""
        return rows.hint("rebalance", *self.partition_by) if self.partition_by else rows

    def draft(
        self,
        rows: DataFrame,
        keep_other_partitions: bool = False,
        batch_id: int | None = None,
    ) -> StagedWrite:
        """Stage already ``clustered`` rows as an overwrite that can be validated before it is visible to readers."""
        name = self._write(rows)

        def update_folders(folders: list[str]) -> list[str]:
            return self._overlay(folders, name) if keep_other_partitions else [name]

        return StagedWrite(
            read=lambda: self._read([name]),
            publish=lambda: self._point_to(batch_id, update_folders),
        )

    def _write(self, rows: DataFrame) -> str:
        """Write ``rows`` to a new, uncommitted subfolder and return its name."""
        name = unique_name("rows")
        writer = (
            self._conformed(rows)
            .write.format(self.file_format)
            .options(**self.file_options)
        )
        writer.save(self.folder / name, partitionBy=self.partition_by or None)
        return name

    def _point_to(
        self, batch_id: int | None, update_folders: Callable[[list[str]], list[str]]
    ) -> None:
        self._change(
            batch_id,
            lambda version: replace(version, folders=update_folders(version.folders)),
        )

    def _overlay(self, folders: list[str], new_folder: str) -> list[str]:
        """Return the partition folders in ``new_folder``, plus those in ``folders`` that it does not overwrite."""
        if not self.partition_by:
            return [new_folder]
        partition_paths = [
            path
            for name in [*folders, new_folder]
            for path in self._partition_folders(name)
        ]
        return sorted(
            {path.partition("/")[2]: path for path in partition_paths}.values()
        )

    def _partition_folders(self, name: str) -> list[str]:
        return (
            [name]
            if "/" in name
            else self.folder.find(name + "/*=*" * len(self.partition_by))
        )

    def _catalog_statements(
        self, version: Version, previous: Version | None
    ) -> Iterable[str]:
        location = to_sql_literal(
            self.folder / (version.folders[0] if version.folders else "no_rows")
        )
        if not version.folders:
            self.folder.make("no_rows")
        return [
            f"CREATE TABLE IF NOT EXISTS {self.catalog_name} ({to_ddl(self.columns)}) USING parquet LOCATION {location}",
            f"ALTER TABLE {self.catalog_name} SET LOCATION {location}",
        ]


class CsvTable(Table):
    """A table stored as UTF-8 CSV files with a header, for tools that cannot read Parquet."""

    file_format = "csv"
    # By default, Spark trims whitespace, escapes quotes with a backslash, drops a NUL next to a quote and splits
    # records at quoted line breaks. An explicit lineSep prevents it from converting a quoted CRLF to LF.
    file_options = {
        "header": "true",
        "escape": '"',
        "charToEscapeQuoteEscaping": '"',
        "multiLine": "true",
        "lineSep": "\n",
        "emptyValue": "",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }


def to_sql_literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
