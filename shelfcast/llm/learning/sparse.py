"""Hashed feature matrices in compressed sparse row (CSR) format."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfcast.llm.texts import lengths_to_offsets, reduce_segments

SPARSE_FIELDS = {"buckets": "array<int>", "amounts": "array<float>"}


@dataclass(frozen=True)
class SparseRows:
    """CSR matrix with column indices in ``buckets`` and values in ``amounts``.

    Row ``i`` is the slice ``offsets[i]:offsets[i + 1]`` of both arrays.
    """

    offsets: np.ndarray
    buckets: np.ndarray
    amounts: np.ndarray

    @classmethod
    def summed(
        cls,
        row_indices: np.ndarray,
        buckets: np.ndarray,
        values: np.ndarray,
        row_count: int,
    ) -> "SparseRows":
        """Build a matrix from unsorted coordinate (COO) entries, summing those with the same row and bucket."""
        keys, inverse = np.unique(
            row_indices.astype(np.int64) << 32 | buckets, return_inverse=True
        )
        offsets = np.searchsorted(keys >> 32, np.arange(row_count + 1))
        return cls(
            offsets,
            keys.astype(np.int32),
            np.bincount(inverse, values).astype(np.float32),
        )

    @classmethod
    def stacked(cls, blocks: Sequence["SparseRows"]) -> "SparseRows":
        """Stack one or more ``blocks`` vertically, preserving row order."""
        offsets = lengths_to_offsets(
            np.concatenate([np.diff(block.offsets) for block in blocks])
        )
        return cls(
            offsets,
            *(
                np.concatenate([getattr(block, name) for block in blocks])
                for name in SPARSE_FIELDS
            )
        )

    @classmethod
    def from_arrow(cls, batch: pa.RecordBatch) -> "SparseRows":
        """Return a view over the ``SPARSE_FIELDS`` columns of ``batch``."""
        buckets, values = (batch[name].flatten().to_numpy() for name in SPARSE_FIELDS)
        return cls(
            lengths_to_offsets(batch["buckets"].value_lengths().to_numpy()),
            buckets,
            values,
        )

    def to_arrow(self) -> dict[str, pa.Array]:
        """Convert the matrix to one Arrow list array per field in ``SPARSE_FIELDS``."""
        return {
            name: pa.ListArray.from_arrays(self.offsets, getattr(self, name))
            for name in SPARSE_FIELDS
        }

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def per_entry(self, row_values: np.ndarray) -> np.ndarray:
        """Repeat each row's value once per stored entry in that row."""
        return np.repeat(row_values, np.diff(self.offsets))

    def holds(self, target_buckets: np.ndarray) -> np.ndarray:
        """Return a boolean matrix of which ``target_buckets`` each row contains. The targets must be distinct."""
        indices = (
            pc.index_in(self.buckets, pa.array(target_buckets)).fill_null(-1).to_numpy()
        )
        found = indices >= 0
        mask = np.zeros((len(self), len(target_buckets)), bool)
        mask[self.per_entry(np.arange(len(self)))[found], indices[found]] = True
        return mask

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Compute the matrix-vector product ``X @ weights``, with one result per row."""
        return reduce_segments(weights.take(self.buckets) * self.amounts, self.offsets)

    def transposed_dot(self, row_weights: np.ndarray, dim: int) -> np.ndarray:
        """Compute ``X.T @ row_weights``, with one result for each of the ``dim`` buckets."""
        return np.bincount(
            self.buckets, self.per_entry(row_weights) * self.amounts, dim
        )
