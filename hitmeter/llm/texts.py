"""Vectorised byte access, word splitting and hashing, without a Python object per word."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from hitmeter.llm.arrays import (
    sizes_to_offsets,
    extend_hash,
    concat_ranges,
    release_memory,
    mix64,
    slice_by_weight,
)
from hitmeter.shipping import ship_package

SLICE_BYTES = 1 << 20

# Lookup tables for `bytes.translate`: 1 for word bytes, 0 for separators.
NON_SPACE_TABLE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC_TABLE = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))

LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def text_or_empty(text: Column | str) -> Column:
    """Normalise text for all operators: null becomes empty and invalid UTF-8 becomes U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield row slices so that working memory scales with `slice_bytes` or the longest text."""
    return slice_by_weight(pc.binary_length(texts).to_numpy() + 1, slice_bytes)


def map_texts(
    func: Callable[[pa.Array], pa.Array], return_type: str, text: Column | str
) -> Column:
    """Apply `func` as an Arrow UDF in bounded slices. It must return one value per text."""
    ship_package(SparkSession.active())

    def apply(texts: pa.Array) -> pa.Array:
        values = pa.concat_arrays(
            [func(texts[batch]) for batch in iter_text_slices(texts)]
        )
        release_memory()
        return values

    return F.arrow_udf(apply, return_type)(text_or_empty(text))


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte lengths and concatenated bytes of a string or binary array without nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    if not len(texts) or data is None:
        return np.zeros(len(texts), np.int64), np.zeros(0, np.uint8)
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return np.diff(offsets), np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]


@dataclass(frozen=True)
class Words:
    """A batch of words, as ordered byte ranges of `data`. `counts` is the word count per text."""

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, word_byte_table: bytes = NON_SPACE_TABLE) -> Words:
        """Split texts into maximal runs of the bytes flagged in `word_byte_table`."""
        empty = pa.scalar("", texts.type)
        space = pa.scalar(" ", texts.type)
        sizes, flat_bytes = flatten_bytes(
            pc.binary_join_element_wise(texts, empty, space)
        )
        data = flat_bytes.tobytes() + b" " * 8
        is_word_byte = np.frombuffer(data.translate(word_byte_table), bool)
        starts, ends = (
            np.flatnonzero(np.diff(is_word_byte, prepend=False)).reshape(-1, 2).T.copy()
        )
        return cls(
            data,
            starts,
            ends - starts,
            np.diff(np.searchsorted(starts, sizes_to_offsets(sizes))),
        )

    def cut_between(self, left_bytes: bytes, right_bytes: bytes) -> Words:
        """Split words wherever a byte in `left_bytes` is followed by a byte in `right_bytes`."""
        tables = (
            bytes(byte in byte_set for byte in range(256))
            for byte_set in (left_bytes, right_bytes)
        )
        is_left, is_right = (
            np.frombuffer(self.data.translate(table), bool) for table in tables
        )
        split_points = np.flatnonzero(is_left[:-1] & is_right[1:]) + 1
        insert_idx = np.searchsorted(self.starts, split_points)
        starts = np.insert(self.starts, insert_idx, split_points)
        ends = np.insert(self.starts + self.lengths, insert_idx - 1, split_points)
        split_counts = np.diff(
            np.searchsorted(insert_idx, sizes_to_offsets(self.counts), "right")
        )
        return Words(self.data, starts, ends - starts, self.counts + split_counts)

    def spelled(self, indices: np.ndarray) -> pa.Array:
        """Return the words at `indices` as an Arrow string array."""
        lengths = self.lengths[indices]
        data = np.frombuffer(self.data, np.uint8)[
            concat_ranges(self.starts[indices], lengths)
        ]
        buffers = map(pa.py_buffer, (sizes_to_offsets(lengths), data))
        return pa.LargeStringArray.from_buffers(len(indices), *buffers)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        hashes = mix64(self.read(self.starts, self.lengths))
        long_idx = np.flatnonzero(self.lengths > 8)
        extra_blocks = (self.lengths[long_idx] - 1) // 8
        word_idx = np.repeat(long_idx, extra_blocks)
        offsets = 8 * concat_ranges(1, extra_blocks)
        block_hashes = mix64(
            self.read(self.starts[word_idx] + offsets, self.lengths[word_idx] - offsets)
        )
        hashes[long_idx] += np.add.reduceat(
            extend_hash(block_hashes, offsets), sizes_to_offsets(extra_blocks)[:-1]
        )
        return extend_hash(hashes, self.lengths)

    def read(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Read up to the first eight bytes of each range of `data` as a little-endian uint64."""
        uint64_view = np.ndarray((len(self.data) - 7,), "<u8", self.data, strides=(1,))
        return uint64_view[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]
