"""NumPy views of Arrow columns and vectorized operations on ragged arrays.

A ragged array is a flat array plus ``bounds``: row ``i`` is ``values[bounds[i]:bounds[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to ragged array bounds."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def bounds_to_row_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each row."""
    bounds = lengths_to_bounds(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def reduce_rows(
    operation: np.ufunc,
    values: np.ndarray,
    bounds: np.ndarray,
    dtype: type | None = None,
) -> np.ndarray:
    """Reduce each row along the last axis. Empty rows reduce to 0."""
    is_nonempty = bounds[1:] > bounds[:-1]
    reduced = operation.reduceat(values, bounds[:-1][is_nonempty], axis=-1, dtype=dtype)
    if is_nonempty.all():
        return reduced
    result = np.zeros((*values.shape[:-1], len(is_nonempty)), reduced.dtype)
    result[..., is_nonempty] = reduced
    return result


def count_true_per_row(mask: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Count the true values in each row."""
    return reduce_rows(np.add, mask, bounds, np.int32)


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive stop indices of each run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[0::2], edges[1::2]


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def distinct_per_row(
    values: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's distinct values in ascending order, with their bounds."""
    sorted_values = values.copy()
    for start, stop in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        sorted_values[start:stop].sort()
    keep_mask = mark_run_starts(sorted_values)
    keep_mask[bounds[bounds < len(keep_mask)]] = True
    return sorted_values[keep_mask], lengths_to_bounds(
        count_true_per_row(keep_mask, bounds)
    )


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield row slices with total size at most ``limit``. An oversized row gets its own slice."""
    bounds, start = lengths_to_bounds(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1, int(np.searchsorted(bounds, bounds[start] + limit, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def to_ragged_bytes(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Convert a non-null string or binary column to a ragged byte array."""
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_column(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Convert a ragged array to a binary column holding the raw bytes of each row."""
    offsets = bounds.astype(np.int64) * values.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def to_list_column(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """Convert a ragged array to a list column."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def to_struct_column(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Combine equal-length columns into a struct column."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
