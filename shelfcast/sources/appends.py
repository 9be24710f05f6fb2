"""Append-based tables whose write cost is independent of the number of previous appends.

Each non-empty append writes one segment directory. Sixteen small segments of one generation are compacted into one
of the next, so a table has at most a few dozen small segments, plus those that are too large to be worth rewriting.
"""

from collections.abc import Callable, Collection, Iterator, Sequence
from dataclasses import replace
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators.keyed import latest_per_key
from shelfcast.schemas import Columns, to_ddl
from shelfcast.session import observe_metrics
from shelfcast.sources.tables import StoredTable, Version, to_sql_literal

FOLDERS_PER_COMPACTION = 16
LARGE_FOLDER_BYTES = 4 << 30


class Segment(NamedTuple):
    """Metadata for a data directory: the version range it may contain, its compaction generation and its size."""

    name: str
    first: int
    last: int
    generation: int
    byte_count: int


class AppendTable(StoredTable):
    """A table that tracks which version appended each row."""

    def append(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Append ``rows`` atomically. An already committed ``batch_id`` is skipped."""
        self._change(
            batch_id,
            lambda version: _with_segments(
                version, [*_get_segments(version), *self._new_part(rows, version)]
            ),
        )
        self._compact()

    def restate(
        self,
        append_numbers: Collection[int],
        kept: Callable[[DataFrame], DataFrame],
        rows: DataFrame,
    ) -> None:
        """In one commit, append ``rows`` and rewrite the segments covering ``append_numbers`` with the ``kept`` filter."""

        def apply_restatement(version: Version) -> Version:
            segments = []
            for segment in _get_segments(version):
                is_affected = any(
                    segment.first <= number <= segment.last for number in append_numbers
                )
                segments += (
                    self._written(kept(self._numbered([segment])), segment)
                    if is_affected
                    else [segment]
                )
            version = (
                replace(version, last_removal=version.number)
                if append_numbers
                else version
            )
            return _with_segments(version, [*segments, *self._new_part(rows, version)])

        self._change(None, apply_restatement)
        self._compact()

    def read_after(self, version_number: int, numbered: bool = False) -> DataFrame:
        """Read the rows appended after the given version. If ``numbered``, include each row's version as ``append_no``."""
        appended_df = self._appended_after(version_number, self.version())
        return appended_df if numbered else appended_df.drop("append_no")

    def unseen_by(self, downstream_table: StoredTable) -> tuple[DataFrame, int]:
        """Return the rows that ``downstream_table`` has not processed yet, with ``append_no``, and their batch ID."""
        current = self.version()
        return (
            self._appended_after(downstream_table.version().last_batch, current),
            current.number,
        )

    def changes_after(self, version_number: int) -> tuple[DataFrame, DataFrame | None]:
        """Return the rows to insert and the rows to delete, if any, to bring the given version up to date."""
        current = self.version()
        if current.last_removal <= version_number or version_number <= 0:
            return self.read_after(version_number), None
        old_dirs = set(Version.load(self.folder, version_number).folders)
        new_dirs = set(current.folders)
        return self._read(sorted(new_dirs - old_dirs)), self._read(
            sorted(old_dirs - new_dirs)
        )

    def _appended_after(self, number: int, current: Version) -> DataFrame:
        return self._numbered(
            [segment for segment in _get_segments(current) if segment.last > number]
        ).filter(f"append_no > {number}")

    def _numbered(self, segments: Sequence[Segment]) -> DataFrame:
        """Read segments with ``append_no``. Only rewritten segments store it; others default to their own version."""
        reader = self.spark.read.schema(to_ddl({**self.columns, "append_no": "bigint"}))
        dfs = [
            reader.parquet(self.folder / segment.name).fillna(
                {"append_no": segment.first}
            )
            for segment in segments
        ]
        return (
            reduce(DataFrame.union, dfs)
            if dfs
            else self._read([]).withColumn("append_no", F.expr("0L"))
        )

    def _new_part(self, rows: DataFrame, version: Version) -> list[Segment]:
        return self._written(
            self._conformed(rows), Segment("", version.number, version.number, 0, 0)
        )

    def _written(self, rows: DataFrame, template: Segment) -> list[Segment]:
        """Write ``rows`` to a new segment and return it in a list, which is empty if there are no rows."""
        rows, observation = observe_metrics(rows, rows="count(*)")

        def write(path: str) -> bool:
            rows.write.parquet(path)
            return observation.get["rows"] > 0

        name = self.folder.fill_new("rows", write)
        return (
            [template._replace(name=name, byte_count=self.folder.byte_count(name))]
            if name
            else []
        )

    def _compact(self) -> None:
        def apply_compaction(version: Version) -> Version:
            template = Segment(
                "", candidates[0].first, version.number, candidates[0].generation + 1, 0
            )
            compacted = self._written(
                self._condensed(self._numbered(candidates)).hint("rebalance"), template
            )
            return _with_segments(
                version,
                [
                    *(
                        segment
                        for segment in _get_segments(version)
                        if segment not in candidates
                    ),
                    *compacted,
                ],
            )

        while candidates := _select_compaction_candidates(
            _get_segments(self.version())
        ):
            self._change(None, apply_compaction)

    def _condensed(self, rows: DataFrame) -> DataFrame:
        """Return the rows to retain during compaction."""
        return rows

    def _catalog_statements(
        self, version: Version, previous: Version | None
    ) -> Iterator[str]:
        """Yield DDL for added, moved or removed segments only. Each is a partition keyed by its last version."""
        if previous is None:
            yield (
                f"CREATE TABLE IF NOT EXISTS {self.catalog_name} ({to_ddl(self.columns)}, append_no bigint) "
                f"USING parquet PARTITIONED BY (append_no) LOCATION {to_sql_literal(self.folder.path)}"
            )
        expected = {segment.last: segment.name for segment in _get_segments(version)}
        registered = (
            {segment.last: segment.name for segment in _get_segments(previous)}
            if previous
            else self._shown(version, expected)
        )
        partitions_to_drop = [
            f"PARTITION (append_no = {number})"
            for number, _ in registered.items() - expected.items()
        ]
        partitions_to_add = [
            f"PARTITION (append_no = {number}) LOCATION {to_sql_literal(self.folder / name)}"
            for number, name in expected.items() - registered.items()
        ]
        if partitions_to_drop:
            yield f"ALTER TABLE {self.catalog_name} DROP IF EXISTS {', '.join(partitions_to_drop)}"
        if partitions_to_add:
            yield f"ALTER TABLE {self.catalog_name} ADD IF NOT EXISTS {' '.join(partitions_to_add)}"

    def _shown(
        self, version: Version, expected: dict[int, str]
    ) -> dict[int, str | None]:
        """Return the partitions registered in the catalog. Their locations may be stale once rows have been deleted."""
        partition_rows = (
            self.spark.sql(f"SHOW PARTITIONS {self.catalog_name}").collect()
            if version.number
            else []
        )
        append_numbers = (
            int(partition.removeprefix("append_no=")) for (partition,) in partition_rows
        )
        return {
            number: None if version.last_removal else expected.get(number)
            for number in append_numbers
        }


class KeyedLog(AppendTable):
    """A merge-on-read table: upserts are appended without reading or rewriting existing rows.

    Reads return the latest row per ``key`` according to ``order``. Compaction drops superseded rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Columns,
        key: Sequence[str],
        order: Sequence[str],
    ):
        super().__init__(spark, path, columns)
        self.key, self.order = key, order

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._condensed(super().read())

    def _condensed(self, rows: DataFrame) -> DataFrame:
        return latest_per_key(rows, self.key, self.order)


def _get_segments(version: Version) -> list[Segment]:
    """Return the version's segments. A version pointer without ``contents`` has one segment per append."""
    numbered_dirs = enumerate(version.folders, start=1)
    return [
        Segment(name, *version.contents.get(name, (number, number, 0, 0)))
        for number, name in numbered_dirs
    ]


def _with_segments(version: Version, segments: list[Segment]) -> Version:
    contents = {name: metadata for name, *metadata in segments}
    return replace(version, folders=list(contents), contents=contents)


def _select_compaction_candidates(segments: list[Segment]) -> list[Segment]:
    """Select a batch of small segments from the lowest generation that has enough to compact."""
    small_segments = [
        segment for segment in segments if segment.byte_count < LARGE_FOLDER_BYTES
    ]
    for generation in sorted({segment.generation for segment in small_segments}):
        candidates = sorted(
            (segment for segment in small_segments if segment.generation == generation),
            key=lambda segment: segment.first,
        )
        if len(candidates) >= FOLDERS_PER_COMPACTION:
            return candidates[:FOLDERS_PER_COMPACTION]
    return []
