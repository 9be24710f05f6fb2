"""Batching helpers that bound a Python task's memory usage regardless of row count.

Python workers run outside the executor heap, are reused, and retain much of their peak memory.
"""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import SparkSession

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * 1024 * 1024
# Bytes that a task converts to Python objects at a time, and that it buffers before emitting a batch.
MAX_BUFFER_BYTES = 1024 * 1024


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Set a small Arrow batch size unless one is configured, since several copies of each batch are held off-heap."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def iter_python_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield rows in order as dicts, converting slices that average ``MAX_BUFFER_BYTES`` and have at least one row."""
    for batch in batches:
        rows_per_slice = max(
            batch.num_rows * MAX_BUFFER_BYTES // max(batch.nbytes, MAX_BUFFER_BYTES), 1
        )
        for start in range(0, batch.num_rows, rows_per_slice):
            yield from batch.slice(start, rows_per_slice).to_pylist()


def batched_by_size[T](
    items: Iterable[T], get_byte_size: Callable[[T], int], max_items: int
) -> Iterator[list[T]]:
    """Batch ``items`` in order, flushing once a batch has ``max_items`` items or at least ``MAX_BUFFER_BYTES``."""
    buffer, buffer_bytes = [], 0
    for item in items:
        buffer.append(item)
        buffer_bytes += get_byte_size(item)
        if len(buffer) == max_items or buffer_bytes >= MAX_BUFFER_BYTES:
            yield buffer
            buffer, buffer_bytes = [], 0
    if buffer:
        yield buffer
