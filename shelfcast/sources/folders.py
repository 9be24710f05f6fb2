"""Utilities for small metadata files on any file system Spark is configured to use."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelfcast.session import unique_name


class Folder:
    """A directory on a Hadoop-compatible file system. This class never reads or writes table rows itself."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._path_class(path)
        self._system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._root = self._system.makeQualified(hadoop_path)
        self.path: str = self._root.toString()

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    @property
    def uri(self) -> str:
        """The path as a percent-encoded URI, as expected by other libraries."""
        return self._root.toUri().toASCIIString()

    def make(self, name: str) -> None:
        """Create a subdirectory if it does not exist."""
        self._system.mkdirs(self._child(name))

    def find(self, pattern: str) -> list[str]:
        """Return the sorted paths matching a glob pattern, relative to this directory."""
        return [
            self._relative(status)
            for status in self._system.globStatus(self._child(pattern)) or ()
        ]

    def has(self, name: str) -> bool:
        """Return whether a file or subdirectory with this name exists."""
        return self._system.exists(self._child(name))

    def fill_new(self, prefix: str, write_fn: Callable[[str], bool]) -> str | None:
        """Write a unique subdirectory with ``write_fn`` and return its name, or delete it if ``write_fn`` returns False."""
        name = unique_name(prefix)
        if write_fn(self / name):
            return name
        self._system.delete(self._child(name), True)
        return None

    def byte_count(self, name: str) -> int:
        """Return the total size of a file or subdirectory in bytes."""
        return self._system.getContentSummary(self._child(name)).getLength()

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_new(self, name: str, content: str | bytes) -> None:
        """Create a file atomically, raising ``FileExistsError`` if it already exists."""
        temp_path = self._child(unique_name("_draft"))
        target_path = self._child(name)
        stream = self._system.create(temp_path)
        try:
            stream.write(content.encode() if isinstance(content, str) else content)
        finally:
            stream.close()
        if self._system.exists(target_path) or not self._system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"another writer has created {self / name}")

    def _child(self, name: str):
        return self._path_class(self._root, name)

    def _relative(self, status) -> str:
        return status.getPath().toString().removeprefix(f"{self.path}/")


def read_parquet_columns(df: DataFrame) -> list[str]:
    """Return the column names in the first Parquet file of ``df``. Reading the footer directly avoids a Spark job."""
    spark = df.sparkSession
    files = df._jdf.inputFiles()
    if not files:
        return df.columns
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(
        getattr(spark._jvm, "java.net.URI")(files[0])
    )
    reader = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    schema = (
        reader.readFooter(spark._jsc.hadoopConfiguration(), path)
        .getFileMetaData()
        .getSchema()
    )
    return [schema.getFieldName(index) for index in range(schema.getFieldCount())]
