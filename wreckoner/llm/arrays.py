"""NumPy and Arrow helpers for code that runs on the executors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterable[pa.RecordBatch]

# Odd 64-bit multiplier for polynomial hashes, derived from the golden ratio's fractional part.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 output function, a pseudorandom bijection on 64-bit integers."""
    mixed = values.astype(np.uint64, copy=False) + HASH_MULTIPLIER
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and every row that differs from the previous one in any column."""
    is_start = np.zeros(len(columns[0]), dtype=bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive equal rows."""
    starts = np.flatnonzero(is_run_start(*columns))
    return starts, np.diff(starts, append=len(columns[0]))


def enumerate_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all pairs (i, k) with ``0 <= k < counts[i]``, in order, as two arrays."""
    group_idx = np.repeat(np.arange(len(counts)), counts)
    return group_idx, np.arange(len(group_idx)) - np.repeat(
        np.cumsum(counts) - counts, counts
    )


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Return consecutive slices whose total size, excluding the last item, is below ``limit``."""
    starts, _ = find_runs((np.cumsum(sizes) - sizes) // limit)
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    )


def split_batches_by_bytes(
    batches: Batches, column: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty batches with about ``target_bytes`` bytes in ``column``."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        yield from (
            batch[row_slice] for row_slice in slice_by_size(sizes, target_bytes)
        )


def rebatch_by_group(batches: Batches, keys: Sequence[str]) -> Iterator[pa.RecordBatch]:
    """Rebatch so that no group spans two batches. Input must be sorted by the numeric ``keys``."""
    last_group = None
    for batch in filter(len, batches):
        combined = (
            batch if last_group is None else pa.concat_batches([last_group, batch])
        )
        starts, _ = find_runs(*(combined[key].to_numpy() for key in keys))
        last_group = combined.slice(starts[-1])
        if starts[-1]:
            yield combined.slice(0, starts[-1])
    if last_group is not None:
        yield last_group


def flatten_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary column and its n + 1 value offsets."""
    values = values.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_column(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Invert ``flatten_bytes``. ``data`` can have any dtype; ``offsets`` count its elements."""
    byte_offsets = (offsets * data.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(data.view(np.uint8))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def pack_records(records: np.ndarray, destinations: np.ndarray) -> pa.RecordBatch:
    """Pack fixed-width ``records`` into one binary value per ``destination``, preserving order.

    Packing small records before a shuffle avoids Spark's per-row framing and processing overhead.
    """
    order = np.argsort(destinations, kind="stable")
    destinations = destinations[order].astype(np.int64)
    starts, _ = find_runs(destinations)
    packed = to_binary_column(records.take(order), np.append(starts, len(order)))
    return pa.record_batch({"destination": destinations[starts], "records": packed})


def merge_packed_records(
    batches: Sequence[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Merge packed records into one row per destination, in batches of about ``target_bytes``."""
    combined = pa.concat_batches(batches).sort_by("destination")
    starts, _ = find_runs(combined["destination"].to_numpy())
    data, offsets = flatten_bytes(combined["records"])
    packed = to_binary_column(data, np.append(offsets[starts], offsets[-1]))
    merged = pa.record_batch(
        {"destination": combined["destination"].take(starts), "records": packed}
    )
    return split_batches_by_bytes([merged], "records", target_bytes)


def unpack_records(
    packed: pa.Table | pa.RecordBatch, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack ``pack_records`` output, returning all records and the record count of each row."""
    data, offsets = flatten_bytes(packed["records"])
    return data.view(dtype), np.diff(offsets) // np.dtype(dtype).itemsize


def search_sorted(
    sorted_values: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary search for each target, returning its insertion index and whether it was found."""
    indices = np.searchsorted(sorted_values, targets)
    found = indices < len(sorted_values)
    found[found] = sorted_values[indices[found]] == targets[found]
    return indices, found
