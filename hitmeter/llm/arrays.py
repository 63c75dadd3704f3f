"""NumPy and Arrow helpers for processing data within a single task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# The multipliers of the SplitMix64 finaliser, and the 64-bit golden ratio.
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finaliser."""
    values = values.astype(np.uint64)
    for shift, multiplier in zip((30, 27), MIX_MULTIPLIERS):
        values ^= values >> shift
        values *= multiplier
    values ^= values >> 31
    return values


def extend_hash(hashes: np.ndarray, next_values: np.ndarray | int) -> np.ndarray:
    """Return the updated hashes after appending one element to each sequence."""
    return mix64(
        hashes * GOLDEN_RATIO_64 + np.asarray(next_values).astype(np.uint64, copy=False)
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive group sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_group_ids(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive group sizes to a group id for each element."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def positions_in_runs(values: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run of equal values."""
    return concat_ranges(0, np.diff(find_run_starts(values), append=len(values)))


def slice_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield slices totalling at most `max_weight`. An oversized element gets its own slice."""
    offsets, start = sizes_to_offsets(weights), 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_weight, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def to_list_array(sizes: np.ndarray, values: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from consecutive groups of `values`."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), pa.array(values)
    )


def flatten_lists(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the list sizes and flattened values of an Arrow list column without nulls."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return (
        np.diff(lists.offsets.to_numpy()).astype(np.int64),
        lists.flatten().to_numpy(),
    )


def to_numpy_views(column: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    """Convert an Arrow list column without nulls to one NumPy view per row."""
    sizes, values = flatten_lists(column)
    return np.split(values, np.cumsum(sizes))[:-1]


def release_memory() -> None:
    """Release unused memory to the OS so that a reused worker does not stay at peak usage."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
