"""Landing and staging zones that store raw files unchanged, with a receipt for each file.

``files/<month of arrival>/`` holds one file per upload or API response, named by its id. ``receipts/`` is a Parquet
table that records each file's source and arrival time. A receipt is committed only after its file is fully written.

Reads are driven by the receipts: they are repartitioned across tasks, and each task opens only the files that its
receipts reference. This avoids listing the file directories and shuffling file contents.
"""

import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cache, partial
from itertools import groupby
from math import ceil
from operator import itemgetter

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.batches import (
    MAX_BUFFER_BYTES,
    batched_by_size,
    limit_arrow_batch_size,
    iter_python_rows,
)
from shelfcast.operators.keyed import lookup_join
from shelfcast.schemas import (
    PAGE_REQUEST_SCHEMA,
    SEARCH_REQUEST_SCHEMA,
    UPLOAD_SCHEMA,
    Columns,
    to_ddl,
)
from shelfcast.session import checkpoint_with_metrics
from shelfcast.sources.folders import Folder

# Arrow and the JVM limit a single value to under 2 GB, and copy it in transit.
MAX_VALUE_BYTES = 1 << 30
BATCH_ROWS = 1024
# Lower and upper bounds on the target bytes per task, and the estimated cost in bytes of opening a file.
LEAST_TASK_BYTES = 1 << 20
MOST_TASK_BYTES = 64 << 20
OPENING_BYTES = 32 << 10

FileOpener = Callable[[], pa.NativeFile]
"""Opens the file referenced by a receipt from within a task."""
ToBatches = Callable[[pa.Schema, Iterable[dict]], Iterator[pa.RecordBatch]]
"""Converts a task's rows to Arrow record batches with the given schema."""


class UnreachableFolderError(OSError):
    """Raised when a folder is accessible to Spark but not to pyarrow, which tasks use to open files."""


@dataclass(frozen=True)
class FileKind:
    """The file type and layout of a landing zone. ``described_by`` lists the metadata columns, file id first.

    Files are stored in ``subfolder`` if set, otherwise in a YYYY-MM subfolder derived from the last column.
    """

    extension: str
    described_by: Columns
    content_column: str = "body"
    content_type: str = "string"
    subfolder: str | None = None

    @property
    def id_column(self) -> str:
        """The name of the file id column."""
        return next(iter(self.described_by))

    @property
    def location(self) -> str:
        """The SQL expression for a file's path relative to ``files``."""
        subfolder = (
            f"'{self.subfolder}'"
            if self.subfolder
            else f"left(string({list(self.described_by)[-1]}), 7)"
        )
        return f"concat({subfolder}, '/', {self.id_column}, '.{self.extension}')"

    @property
    def receipt(self) -> dict[str, str]:
        """The schema of the receipts table."""
        return {**self.described_by, "byte_count": "bigint"}


WORKBOOKS = FileKind("xlsx", UPLOAD_SCHEMA, "file_bytes", "binary")
CSV_FILES = FileKind("csv", UPLOAD_SCHEMA)
SEARCH_RESPONSES = FileKind("json", SEARCH_REQUEST_SCHEMA)
EPISODE_PAGES = FileKind("json", PAGE_REQUEST_SCHEMA)


class Landing:
    """A folder that stores files of one kind, created if it does not exist.

    Tasks access files through pyarrow, which does not read the Hadoop configuration. The constructor therefore
    fails fast if the folder's URI scheme or credentials are available only to Hadoop.
    """

    def __init__(self, spark: SparkSession, path: str, kind: FileKind):
        self.spark = spark
        self.kind = kind
        self.folder = Folder(spark, path)
        self.folder.make("files")
        self.folder.make("receipts")
        self._files_uri = re.sub(r"^s3a:", "s3:", f"{self.folder.uri}/files")
        _require_reachable(self._files_uri)

    def put(self, files: DataFrame) -> None:
        """Write ``files`` from the executors. Reusing an id overwrites its file and appends another receipt.

        A file may be split into chunks: consecutive rows with the same id are concatenated in order.
        """
        content_column = self.kind.content_column
        # Pass text as UTF-8 bytes: a single emoji makes a Python string use four bytes for every character.
        chunks = files.selectExpr(
            *self.kind.described_by,
            f"CAST({content_column} AS binary) AS {content_column}",
        )
        receipts = self._in_tasks(
            chunks, partial(_write_files, content_column), self.kind.receipt
        )
        receipts.write.parquet(self.folder / "receipts", mode="append")

    def take_in(self, path: str) -> int:
        """Ingest new workbooks or CSV files from the drop folder at ``path`` and return the number ingested.

        ``object_path`` is relative to the drop folder. The file id is a hash of that path and the modification
        time, so an overwritten file counts as a new upload. Empty files are skipped.
        Only new files are opened, and each is copied as a stream regardless of its size.
        """
        drop_folder = Folder(self.spark, path)
        new_files, metrics = self._measured(
            self.not_landed(self._dropped_files(drop_folder))
        )
        if metrics["files"]:
            copy_files = partial(_copy_files, re.sub(r"^s3a:", "s3:", drop_folder.uri))
            receipts = self._in_tasks(
                new_files.repartition(metrics["tasks"], "file_id"),
                copy_files,
                self.kind.receipt,
            )
            receipts.write.parquet(self.folder / "receipts", mode="append")
        return metrics["files"]

    def not_landed(self, files: DataFrame) -> DataFrame:
        """Return the rows of ``files`` that have no receipt in this landing zone yet."""
        return lookup_join(files, self.receipts(), [self.kind.id_column], "left_anti")

    def receipts(self) -> DataFrame:
        """Return one metadata row per landed file, without opening the files."""
        return self.spark.read.schema(to_ddl(self.kind.receipt)).parquet(
            self.folder / "receipts"
        )

    def read(self, receipts: DataFrame | None = None) -> DataFrame:
        """Return ``receipts`` (all by default) with each file's content added.

        Content is null for a file larger than ``MAX_VALUE_BYTES``, so it can be rejected without affecting
        other files. Use ``read_csv_splits`` to read CSV files of any size.
        """
        return self._with_content(self.dealt_out(receipts)[0])

    def unpack(
        self, receipts: DataFrame, to_batches: ToBatches, columns: Columns
    ) -> DataFrame:
        """Apply ``to_batches`` to ``receipts`` and their binary content, returning rows with schema ``columns``.

        The Python worker opens and parses files one at a time, so their bytes never enter the JVM.
        As in ``read``, content is null for a file larger than ``MAX_VALUE_BYTES``.
        """
        read_files = partial(
            _read_landed_files, partial(_read_whole_file, self.kind.content_column)
        )
        return self._in_tasks(
            self.dealt_out(receipts)[0], read_files, columns, to_batches
        )

    def watch(self, max_files_per_batch: int | None = None) -> DataFrame:
        """Stream landed files in the same format as ``read``. The limit counts Parquet files in ``receipts/``."""
        parallelism = self.spark.sparkContext.defaultParallelism
        return self._with_content(
            self.watch_receipts(max_files_per_batch).repartition(
                parallelism, self.kind.id_column
            )
        )

    def watch_receipts(self, max_files_per_batch: int | None = None) -> DataFrame:
        """Return the receipts as a streaming DataFrame."""
        reader = self.spark.readStream.schema(to_ddl(self.kind.receipt))
        return reader.options(**file_stream_options(max_files_per_batch)).parquet(
            self.folder / "receipts"
        )

    def dealt_out(self, receipts: DataFrame | None = None) -> tuple[DataFrame, int]:
        """Repartition ``receipts`` (all by default) based on total file size; return them and the partition count."""
        checkpointed, metrics = self._measured(
            self.receipts() if receipts is None else receipts
        )
        return (
            checkpointed.repartition(metrics["tasks"], self.kind.id_column),
            metrics["tasks"],
        )

    def map_files(
        self,
        receipts: DataFrame,
        read: Callable[[dict, FileOpener], Iterable],
        columns: Columns,
    ) -> DataFrame:
        """Call ``read`` with each receipt and an opener for its file, returning rows with schema ``columns``."""
        return self._in_tasks(receipts, partial(_read_landed_files, read), columns)

    def _with_content(self, receipts: DataFrame) -> DataFrame:
        column = self.kind.content_column
        files = self.map_files(
            receipts,
            partial(_read_whole_file, column),
            dict(receipts.dtypes) | {column: "binary"},
        )
        return files.selectExpr(
            *receipts.columns, f"CAST({column} AS {self.kind.content_type}) AS {column}"
        )

    def _measured(self, receipts: DataFrame) -> tuple[DataFrame, dict[str, int]]:
        total_bytes_expr = f"coalesce(sum(byte_count + {OPENING_BYTES}), 1)"
        checkpointed, metrics = checkpoint_with_metrics(
            receipts, files="count(*)", work=total_bytes_expr
        )
        bytes_per_core = metrics["work"] / self.spark.sparkContext.defaultParallelism
        bytes_per_task = min(max(bytes_per_core, LEAST_TASK_BYTES), MOST_TASK_BYTES)
        return checkpointed, metrics | {"tasks": ceil(metrics["work"] / bytes_per_task)}

    def _in_tasks(
        self,
        files: DataFrame,
        func: Callable[..., Iterator[dict]],
        columns: Columns,
        to_batches: ToBatches | None = None,
    ) -> DataFrame:
        """Call ``func`` with the filesystem and each partition's rows, adding the file's ``_path`` to every row."""
        uri = self._files_uri
        schema = StructType.fromDDL(to_ddl(columns))
        arrow_schema = to_arrow_schema(schema)

        def process_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            fs, root = pyarrow.fs.FileSystem.from_uri(uri)
            rows = (
                row | {"_path": f"{root}/{row['_path']}"}
                for row in iter_python_rows(batches)
            )
            return (to_batches or _in_batches)(arrow_schema, func(fs, rows))

        limit_arrow_batch_size(files.sparkSession)
        return files.selectExpr("*", f"{self.kind.location} AS _path").mapInArrow(
            process_partition, schema
        )

    def _dropped_files(self, folder: Folder) -> DataFrame:
        extension_glob = "".join(
            f"[{letter}{letter.upper()}]" for letter in self.kind.extension
        )
        reader = self.spark.read.format("binaryFile").option(
            "pathGlobFilter", f"*.{extension_glob}"
        )
        object_path = f"substr(path, {len(folder.path) + 2})"
        return reader.load(folder.path, recursiveFileLookup=True).selectExpr(
            f"shiftrightunsigned(xxhash64({object_path}, modificationTime), 1) AS file_id",
            f"{object_path} AS object_path",
            "timestampadd(MICROSECOND, unix_micros(modificationTime), TIMESTAMP_NTZ '1970-01-01') AS landed_at",
            "length AS byte_count",
        )


def file_stream_options(max_files_per_batch: int | None = None) -> dict[str, str | int]:
    """Return file stream options that never skip a file. Files over the limit are deferred to the next batch.

    By default, Spark ignores files modified more than a week before the newest file.
    """
    return {"maxFileAge": "36500d"} | (
        {"maxFilesPerTrigger": max_files_per_batch} if max_files_per_batch else {}
    )


def _require_reachable(uri: str) -> None:
    try:
        fs, root = pyarrow.fs.FileSystem.from_uri(uri)
        file_type = fs.get_file_info(root).type
    except (pa.ArrowException, OSError) as error:
        raise UnreachableFolderError(f"pyarrow cannot open {uri}: {error}") from error
    if file_type != pyarrow.fs.FileType.Directory:
        raise UnreachableFolderError(
            f"pyarrow does not find the folder {uri} that Spark has made"
        )


def _in_batches(schema: pa.Schema, rows: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    def get_content_size(row: dict) -> int:
        return sum(len(value) for value in row.values() if isinstance(value, bytes))

    return (
        pa.RecordBatch.from_pylist(batch, schema)
        for batch in batched_by_size(rows, get_content_size, BATCH_ROWS)
    )


def _read_landed_files(
    read: Callable[[dict, FileOpener], Iterable],
    fs: pyarrow.fs.FileSystem,
    rows: Iterable[dict],
) -> Iterator[dict]:
    for row in rows:
        yield from read(row, partial(fs.open_input_file, row["_path"]))


def _read_whole_file(
    content_column: str, receipt: dict, open_file: FileOpener
) -> list[dict]:
    with open_file() as file:
        return [
            receipt
            | {content_column: file.read() if file.size() <= MAX_VALUE_BYTES else None}
        ]


def _write_files(
    content_column: str, fs: pyarrow.fs.FileSystem, rows: Iterable[dict]
) -> Iterator[dict]:
    """Write each file to a temporary path and rename it once complete, so task retries are safe."""
    ensure_folder = cache(fs.create_dir)
    for path, chunks in groupby(rows, itemgetter("_path")):
        folder = path.rpartition("/")[0]
        ensure_folder(folder)
        temp_path = f"{folder}/_draft_{uuid.uuid4().hex}"
        byte_count = 0
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 16
        ) as stream:
            for chunk in chunks:
                byte_count += stream.write(chunk.pop(content_column))
        fs.move(temp_path, path)
        yield chunk | {"byte_count": byte_count}


def _copy_files(
    source_uri: str, fs: pyarrow.fs.FileSystem, rows: Iterable[dict]
) -> Iterator[dict]:
    source_fs, root = pyarrow.fs.FileSystem.from_uri(source_uri)

    def read_chunks(row: dict) -> Iterator[dict]:
        with source_fs.open_input_file(f"{root}/{row['object_path']}") as file:
            while content := file.read(MAX_BUFFER_BYTES):
                yield row | {"content": content}

    return _write_files(
        "content", fs, (chunk for row in rows for chunk in read_chunks(row))
    )
