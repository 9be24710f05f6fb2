"""Text batches stored as flat NumPy arrays, so tasks can find and count words with vectorized operations."""

from collections.abc import Iterable
from functools import cached_property
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

# Match the seed of Spark's xxhash64 so that Python and Spark produce the same hash for a text.
HASH_SEED = 42
WHITE_SPACE = b" \t\n\v\f\r"


def digests(values: Iterable[bytes | str]) -> np.ndarray:
    """Return the unsigned XXH64 hash of each value."""
    return np.fromiter(map(xxh64_intdigest, values, repeat(HASH_SEED)), np.uint64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment ``lengths`` to start offsets, followed by the end offset of the last segment."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def reduce_segments(
    values: np.ndarray, offsets: np.ndarray, ufunc: np.ufunc = np.add
) -> np.ndarray:
    """Reduce ``values`` between consecutive ``offsets`` with ``ufunc`` (sum by default). Empty segments give 0."""
    result = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    is_nonempty = offsets[:-1] < offsets[1:]
    result[is_nonempty] = ufunc.reduceat(
        values, offsets[:-1][is_nonempty], dtype=result.dtype
    )
    return result


def next_in_segment(
    values: np.ndarray, offsets: np.ndarray, end: int = 0
) -> np.ndarray:
    """Shift ``values`` left by one within each segment, filling the segment's last position with ``end``."""
    shifted = np.roll(values, -1)
    shifted[offsets[offsets > 0] - 1] = end
    return shifted


def factorize_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Dictionary-encode pairs from two arrays of non-negative 32-bit codes, in order of first appearance."""
    return (
        pa.array(left.astype(np.int64) << 32 | right)
        .dictionary_encode()
        .indices.to_numpy()
    )


class Texts:
    """Texts in one UTF-8 buffer: text ``i`` is ``data[offsets[i]:offsets[i + 1]]``. Nulls become empty strings."""

    def __init__(self, strings: pa.Array):
        self.strings = strings.cast(pa.large_string()).fill_null("")
        _, offsets, data = self.strings.buffers()
        offsets = np.frombuffer(
            offsets, np.int64, len(strings) + 1, 8 * self.strings.offset
        )
        self.data: bytes = data[offsets[0] : offsets[-1]].to_pybytes()
        self.offsets = offsets - offsets[0]

    def __len__(self) -> int:
        return len(self.strings)

    @cached_property
    def words(self) -> "Runs":
        """The words of each text, split on ASCII whitespace."""
        return Runs(self, ~self.among(WHITE_SPACE))

    @cached_property
    def character_offsets(self) -> np.ndarray:
        """Like ``offsets``, but in code points."""
        return lengths_to_offsets(pc.utf8_length(self.strings).to_numpy())

    @cached_property
    def characters_before(self) -> np.ndarray:
        """The number of code points that start before each byte offset, up to and including ``len(data)``."""
        return lengths_to_offsets(np.frombuffer(self.data, np.uint8) & 0xC0 != 0x80)

    def among(self, byte_set: bytes) -> np.ndarray:
        """Return a mask of the bytes of ``data`` that are in ``byte_set``."""
        return np.frombuffer(
            self.data.translate(bytes(byte in byte_set for byte in range(256))), bool
        )

    def count(self, byte_set: bytes) -> np.ndarray:
        """Count the bytes of each text that are in ``byte_set``."""
        return np.diff(
            np.searchsorted(np.flatnonzero(self.among(byte_set)), self.offsets)
        )


class Runs:
    """Maximal runs of bytes selected by ``mask``, such as words or lines. Runs never cross text boundaries.

    Run ``j`` is ``data[starts[j]:ends[j]]``; text ``i`` has the runs at indices ``offsets[i]`` to ``offsets[i + 1] - 1``.
    """

    def __init__(self, texts: Texts, mask: np.ndarray):
        is_boundary = np.zeros(len(mask) + 1, bool)
        is_boundary[1:-1] = mask[1:] != mask[:-1]
        is_boundary[texts.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        run_indices = np.flatnonzero(mask[boundaries[:-1]])
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(texts.data)]
        self.strings = pa.Array.from_buffers(
            pa.large_string(), len(boundaries) - 1, buffers
        ).take(run_indices)
        self.starts = boundaries[run_indices]
        self.ends = boundaries[run_indices + 1]
        self.offsets = np.searchsorted(self.starts, texts.offsets)
        self.counts = np.diff(self.offsets)

    @cached_property
    def rows(self) -> np.ndarray:
        """The index of the text containing each run."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @property
    def distinct(self) -> pa.Array:
        """The distinct run values across the batch."""
        return self._encoded.dictionary

    @property
    def codes(self) -> np.ndarray:
        """Each run's index in ``distinct``."""
        return self._encoded.indices.to_numpy()

    @cached_property
    def codes_in_text(self) -> np.ndarray:
        """Like ``codes``, but one code per distinct (text index, run value) pair, in order of first appearance."""
        return factorize_pairs(self.rows, self.codes)

    @property
    def is_repeat(self) -> np.ndarray:
        """Whether each run duplicates an earlier run in the same text."""
        return np.diff(np.maximum.accumulate(self.codes_in_text), prepend=-1) == 0

    def per_text(self, values: np.ndarray, ufunc: np.ufunc = np.add) -> np.ndarray:
        """Aggregate per-run ``values`` by text with ``ufunc`` (sum by default)."""
        return reduce_segments(values, self.offsets, ufunc)

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        return self.strings.dictionary_encode()
