"""NumPy and Arrow helpers shared by the operators' Spark tasks."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_SLICE_BYTES = 1 << 20


def mix64(values: np.ndarray) -> np.ndarray:
    """Map 64-bit integers one-to-one to evenly distributed unsigned hashes using the SplitMix64 finalizer."""
    values = values.view(np.uint64)
    values = values ^ (values >> 30)
    values *= _HASH_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _HASH_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def hash_to_bucket(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Map each unsigned hash to one of `n_buckets` equal-width buckets, preserving sort order."""
    return (((hashes >> 32) * np.uint64(n_buckets)) >> 32).view(np.int64)


def sizes_to_offsets(sizes: Iterable[int]) -> np.ndarray:
    """Convert the sizes of contiguous groups to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_group_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's group index and position within its group, given the sizes of contiguous groups."""
    group_idx = np.repeat(np.arange(len(sizes)), sizes)
    return group_idx, np.arange(len(group_idx)) - sizes_to_offsets(sizes)[group_idx]


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal rows, followed by the final end offset."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose total size exceeds `limit` by at most the size of their last item."""
    return (
        slice(*bounds)
        for bounds in pairwise(
            find_run_offsets(sizes_to_offsets(sizes)[:-1] // limit).tolist()
        )
    )


def split_text_batches(
    batches: Iterable[pa.RecordBatch], limit: int = _SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into about `limit` bytes of `text` each, to bound the size of derived arrays."""
    for batch in batches:
        for row_slice in chunk_by_size(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy(), limit
        ):
            yield batch[row_slice]


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Convert each text to UTF-8 bytes, treating null as empty."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def pack_arrays(values: np.ndarray, offsets: Iterable[int]) -> pa.Array:
    """Pack the values between consecutive offsets into binary blobs, avoiding per-element overhead in Spark."""
    return pa.array(
        [values[start:end].tobytes() for start, end in pairwise(offsets)], pa.binary()
    )


def unpack_arrays(blobs: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Unpack binary blobs produced by `pack_arrays` into one flat array."""
    return np.frombuffer(b"".join(blobs.to_pylist()), dtype)
