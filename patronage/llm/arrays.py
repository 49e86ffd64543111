"""Convert between Arrow variable-length arrays and flat NumPy buffers, mostly zero-copy."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and their ``len(values) + 1`` offsets."""
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    offset_dtype = (
        np.int64 if values.type in (pa.large_string(), pa.large_binary()) else np.int32
    )
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, offset_dtype, values.offset + len(values) + 1)
    offsets = offsets[values.offset :].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from the slices of ``data`` between consecutive byte ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def compute_fingerprints(values: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each binary value, deterministic across machines."""
    hashes = map(xxh3_64_intdigest, values.to_numpy(zero_copy_only=False))
    return np.fromiter(hashes, np.uint64, len(values))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length pair."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_run_boundaries(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    return np.flatnonzero(is_boundary)


def deduplicate_sorted(sorted_values: np.ndarray) -> np.ndarray:
    """Return the distinct values of a sorted array."""
    return sorted_values[find_run_boundaries(sorted_values)[:-1]]
