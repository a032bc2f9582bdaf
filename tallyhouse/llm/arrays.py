"""Vectorised NumPy and Arrow helpers for ragged arrays, used to process a batch without looping over its words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa


def iter_cache_sized_slices(length: int, chunk_size: int = 1 << 16) -> Iterator[slice]:
    """Yield slices small enough that the temporaries of chained array operations fit in the CPU cache."""
    return (slice(start, start + chunk_size) for start in range(0, length, chunk_size))


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finaliser."""
    values = values.astype(np.uint64)
    for chunk in (values[rows] for rows in iter_cache_sized_slices(len(values))):
        for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            chunk ^= chunk >> np.uint64(shift)
            chunk *= np.uint64(multiplier)
        chunk ^= chunk >> np.uint64(31)
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_run_ids(lengths: np.ndarray) -> np.ndarray:
    """Expand run lengths into the run index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one in any column."""
    is_start = np.arange(len(columns[0])) == 0
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start indices and lengths of the runs of equal rows."""
    starts = np.flatnonzero(is_run_start(*columns))
    return starts, np.diff(starts, append=len(columns[0]))


def index_within_run(*columns: np.ndarray) -> np.ndarray:
    """Return each row's zero-based index within its run of equal rows."""
    return concat_ranges(0, runs(*columns)[1])


def stable_argsort(values: np.ndarray) -> np.ndarray:
    """Return the indices that sort non-negative integers in ascending order, preserving the order of ties."""
    index_bits = len(values).bit_length()
    if int(values.max(initial=0)) << index_bits >= 2**63:
        return np.argsort(values, kind="stable")
    # Pack each index into the low bits of its value, since NumPy's sort is several times faster than argsort.
    order = values << index_bits
    order |= np.arange(len(values), dtype=np.int32)
    order.sort()
    order &= (1 << index_bits) - 1
    return order


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode hashes or non-negative integers as `(codes, uniques)`, where each code is an index into `uniques`."""
    if values.dtype.kind == "u":
        return pd.factorize(values, size_hint=len(values) // 4)
    order = stable_argsort(values).astype(np.int32)
    codes = np.empty(len(values), np.int32)
    is_start = is_run_start(values[order])
    codes[order] = np.cumsum(is_start, dtype=np.int32) - 1
    return codes, values[order[is_start]]


def merge_spans(
    groups: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans per group. A group's spans must lie after all earlier groups'."""
    order = np.argsort(starts, kind="stable")
    groups = groups[order]
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_start = is_run_start(groups)
    is_start[1:] |= starts[1:] > max_ends[:-1]
    return groups[is_start], starts[is_start], max_ends[np.roll(is_start, -1)]


def split_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Split a sequence into slices with a total size of at most `max_size`. An oversized element gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def to_byte_buffer(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the value offsets of a string or binary array. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_binaries(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the elements of `data` between consecutive `offsets` into binary values, as raw bytes."""
    raw_bytes = np.ascontiguousarray(data).reshape(-1).view(np.uint8)
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(raw_bytes),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def unpack_binaries(values: pa.Array | pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    """Unpack the output of `pack_binaries` into a single read-only array."""
    return np.frombuffer(to_byte_buffer(values)[0], dtype)


def copy_byte_ranges(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Copy byte ranges, which may overlap, into binary values."""
    # The odd-indexed values are the requested ranges. The values between them are never read.
    bounds = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [len(data)]])
    return pack_binaries(data, bounds).take(np.arange(1, 2 * len(starts), 2))


def remove_byte_ranges(
    data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Remove byte ranges from the strings delimited by `offsets`. Ranges must not overlap or cross an offset."""
    keep_starts = np.sort(np.append(offsets[:-1], ends))
    keep_ends = np.sort(np.append(offsets[1:], starts))
    segment_bytes, segment_offsets = to_byte_buffer(
        copy_byte_ranges(data, keep_starts, keep_ends)
    )
    first_segment = np.arange(len(offsets)) + np.searchsorted(starts, offsets)
    return pack_binaries(segment_bytes, segment_offsets[first_segment]).view(
        pa.large_string()
    )


def group_into_lists(
    values: pa.Array | np.ndarray, groups: np.ndarray, n_groups: int
) -> pa.Array:
    """Collect values into one list for each of `n_groups` groups. The values must be sorted by `groups`."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(groups, minlength=n_groups)).astype(np.int32),
        values,
    )
