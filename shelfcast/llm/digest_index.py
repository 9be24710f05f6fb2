"""A string-keyed lookup table backed by memory-mapped files, so lookups stay off-heap and need no shuffle.

Each file is sorted by the 64-bit XXH64 digest of the key. Lookups binary-search the digests and then
compare the stored keys, so hash collisions cannot produce false matches.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles

from shelfcast.llm.texts import digests, lengths_to_offsets
from shelfcast.operators.keyed import SizedLookup
from shelfcast.session import make_scratch_path
from shelfcast.sources.folders import Folder

PART_BYTES = 32 * 1024 * 1024
MAX_INDEX_BYTES = 8 * 1024**3


@dataclass(frozen=True)
class DigestIndex:
    """A handle to the index files, which are partitioned by digest modulo ``part_count``."""

    part_count: int
    files: list[str]

    @classmethod
    def build(
        cls,
        entries: SizedLookup,
        max_bytes: int = MAX_INDEX_BYTES,
        part_bytes: int = PART_BYTES,
    ) -> Self:
        """Index ``entries``, which have distinct ``key`` texts, and have Spark send the files to every executor.

        Tasks sort and encode parts of about ``part_bytes``, and write them to the shared folder; an executor
        that starts later fetches them from there. Every executor's disk gets a copy, so more than ``max_bytes``
        are refused.
        """
        spark = entries.rows.sparkSession
        size_bytes = entries.metrics["size_in_bytes"]
        if size_bytes > max_bytes:
            raise ValueError(
                f"the index would take {size_bytes} bytes on every executor, and {max_bytes} are allowed"
            )
        part_count = size_bytes // part_bytes + 1
        hashed_df = entries.rows.selectExpr(
            "*", "xxhash64(key) AS digest", f"pmod(xxhash64(key), {part_count}) AS part"
        )
        encoded_df = hashed_df.groupBy("part").applyInArrow(_encode, "content binary")
        folder = Folder(spark, make_scratch_path(spark, "digest_index"))
        # The text writer preserves raw bytes, works on any Hadoop file system, and discards failed task attempts.
        encoded_df.selectExpr("string(content)").write.option(
            "maxRecordsPerFile", 1
        ).text(folder.path, compression="none")
        files = [name for name in folder.find("part-*") if folder.byte_count(name)]
        for name in files:
            spark.sparkContext.addFile(f"{folder.uri}/{name}")
        return cls(part_count, files)

    def find(self, keys: Sequence[str], column: str) -> dict[int, object]:
        """Map the position of each matched key in ``keys`` to its ``column`` value. Call this from within a task."""
        lookup_keys = pa.array(keys, pa.large_string())
        hashes = digests(map(str.encode, keys)).view(np.int64)
        partition_ids = hashes % self.part_count
        matches = {}
        for partition_id, batch in self._mapped.items():
            key_indices = np.flatnonzero(partition_ids == partition_id)
            positions, rows = probe(
                batch, lookup_keys.take(key_indices), hashes[key_indices]
            )
            matches.update(
                zip(
                    key_indices[positions].tolist(),
                    batch[column].take(rows).to_pylist(),
                    strict=True,
                )
            )
        return matches

    @cached_property
    def _mapped(self) -> dict[int, pa.RecordBatch]:
        batches = (
            pa.ipc.open_stream(pa.memory_map(SparkFiles.get(name))).read_next_batch()
            for name in self.files
        )
        return {
            batch["digest"][0].as_py() % self.part_count: batch for batch in batches
        }


def probe(
    batch: pa.RecordBatch, keys: pa.Array, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions of ``keys`` found in ``batch`` and their row indices, verifying every digest match."""
    sorted_digests = batch["digest"].to_numpy()
    starts = np.searchsorted(sorted_digests, hashes)
    counts = np.searchsorted(sorted_digests, hashes, "right") - starts
    positions = np.repeat(np.arange(len(hashes)), counts)
    rows = (
        np.arange(len(positions))
        + (starts - lengths_to_offsets(counts)[:-1])[positions]
    )
    is_match = pc.equal(batch["key"].take(rows), keys.take(positions)).to_numpy(
        zero_copy_only=False
    )
    return positions[is_match], rows[is_match]


def _encode(entries: pa.Table) -> pa.Table:
    """Serialize a partition as an Arrow IPC stream. It is read from the start, so a trailing newline is harmless."""
    sorted_entries = entries.drop_columns("part").sort_by("digest").combine_chunks()
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, sorted_entries.schema) as writer:
        writer.write_table(sorted_entries)
    return pa.table({"content": [sink.getvalue().to_pybytes()]})
