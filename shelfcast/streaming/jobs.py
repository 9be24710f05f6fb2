"""Shared streaming utilities: file sources, checkpoint recovery and idempotent per-batch table updates."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfcast.functions.keys import hash_bucket
from shelfcast.operators.partitions import read_affected_partitions
from shelfcast.schemas import Columns, to_ddl
from shelfcast.sources.landing import file_stream_options
from shelfcast.sources.namespaces import Namespace
from shelfcast.sources.tables import Table

# Part of the checkpointed state layout: it can be increased for an existing stream, but never decreased.
NUM_STATE_BUCKETS = 8

Combine = Callable[[DataFrame, DataFrame], DataFrame]
"""A function that merges a table's existing rows with a batch's changes and returns the updated rows."""


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    columns: Columns,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files under ``path`` as a stream, using ``columns`` as the schema."""
    reader = spark.readStream.schema(to_ddl(columns)).options(
        **file_stream_options(max_files_per_batch)
    )
    return reader.parquet(path, recursiveFileLookup=True)


class StreamJob(ABC):
    """Base class for jobs that apply each micro-batch of a stream to the tables in a namespace.

    Spark replays the last batch after an interruption. Each table records its last committed batch id, so a
    replay updates only the tables that have not committed it. The streaming checkpoint is stored in the same
    namespace, because batch ids are only meaningful relative to that checkpoint.
    """

    name: str

    def __init__(self, namespace: Namespace):
        self.spark = namespace.spark
        self.progress_folder = namespace.folder / f"{self.name}_progress"

    def changes(self, stream_df: DataFrame) -> DataFrame:
        """Return the stream whose batches are passed to ``apply``. Aggregations emit only groups with new rows."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the tables. Implementations must be idempotent."""

    def start(self, stream_df: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start the query, or resume from its checkpoint, with a trigger such as ``processingTime='1 minute'``."""
        writer = (
            self.changes(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(self.apply)
        )
        return (writer.trigger(**trigger) if trigger else writer).start(
            checkpointLocation=self.progress_folder
        )

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(stream_df, availableNow=True).awaitTermination()


def fold_into(
    table: Table, changes_df: DataFrame, merge_fn: Combine, batch_id: int
) -> None:
    """Merge ``changes_df`` into the table, unless the batch has already been committed.

    If the table is partitioned by a subset of its key, only the affected partitions are read and rewritten.
    """
    if not table.has_batch(batch_id):
        table.replace_partitions(
            merge_fn(read_affected_partitions(table, changes_df), changes_df), batch_id
        )


def stream_updated_key_history(
    stream_df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Emit the full row history of each key updated in a batch, flagging that batch's rows with ``is_new``.

    Rows are kept in Spark's state store, so a batch reads only the keys it updates. Each key's rows are hashed into
    buckets to spread hot keys across tasks, and a new row triggers an update of every bucket for its key.
    """
    value_columns = [name for name in stream_df.columns if name not in key_columns]
    # In a stream, current_timestamp() is the batch timestamp, even on replay, so it identifies the batch.
    timestamped_df = stream_df.withColumn("batch_time", F.current_timestamp())
    exploded_df = timestamped_df.withColumn(
        "slice", F.expr(f"explode(sequence(0, {NUM_STATE_BUCKETS - 1}))")
    )
    bucket_row = F.when(
        F.col("slice") == hash_bucket(value_columns, NUM_STATE_BUCKETS),
        F.struct(*value_columns, "batch_time"),
    )
    history_df = (
        exploded_df.groupBy(*key_columns, "slice")
        .agg(F.collect_list(bucket_row).alias("rows"))
        .select(*key_columns, F.inline("rows"))
    )
    return history_df.withColumn(
        "is_new", F.expr("batch_time = current_timestamp()")
    ).drop("batch_time")
