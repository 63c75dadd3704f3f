"""Varint encoding of unsigned integer lists as binary values, to reduce shuffle size.

Each integer uses one byte per seven bits (LEB128). Encoding is vectorised over whole columns, so
many short lists incur no more Python overhead than one long list.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from hitmeter.llm.arrays import sizes_to_offsets
from hitmeter.llm.texts import flatten_bytes


def pack(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Encode consecutive groups of `values` with the given `sizes`, one binary value per group."""
    remaining = values.astype(np.min_scalar_type(values.max(initial=0)))
    max_width = max(1, -(-int(remaining.max(initial=0)).bit_length() // 7))
    encoded = np.empty((len(remaining), max_width), np.uint8)
    is_used = np.ones((len(remaining), max_width), bool)
    for position in range(max_width - 1):
        is_used[:, position + 1] = has_more = remaining > 127
        encoded[:, position] = remaining.astype(np.uint8) | has_more * np.uint8(128)
        remaining >>= 7
    encoded[:, -1] = remaining
    data = encoded[is_used]
    offsets = np.append(0, np.flatnonzero(data < 128) + 1)[
        sizes_to_offsets(sizes)
    ].astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(sizes), buffers)


def unpack(column: pa.Array) -> np.ndarray:
    """Decode a column produced by `pack` into a flat array, preserving order."""
    data = flatten_bytes(column)[1]
    last_byte_idx = np.flatnonzero(data < 128)
    lengths = np.diff(last_byte_idx, prepend=-1)
    values = data[last_byte_idx].astype(np.uint64)
    for offset in range(1, lengths.max(initial=0)):
        active_idx = np.flatnonzero(lengths > offset)
        values[active_idx] = (
            values[active_idx] << 7 | data[last_byte_idx[active_idx] - offset] & 127
        )
    return values


def pack_deltas(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Delta-encode each group, then `pack` it. Groups must be sorted and non-empty."""
    deltas = np.diff(values, prepend=np.uint64(0))
    group_starts = sizes_to_offsets(sizes)[:-1]
    deltas[group_starts] = values[group_starts]
    return pack(deltas, sizes)


def unpack_deltas(column: pa.Array, sizes: np.ndarray) -> np.ndarray:
    """Decode a column produced by `pack_deltas` into a flat array, preserving order."""
    # The prefix sum may overflow, but the subtraction cancels the wraparound.
    prefix_sums = np.cumsum(np.append(np.uint64(0), unpack(column)))
    return prefix_sums[1:] - np.repeat(prefix_sums[sizes_to_offsets(sizes)[:-1]], sizes)
