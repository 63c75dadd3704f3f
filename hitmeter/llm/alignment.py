"""Banded edit (Levenshtein) distance and edit similarity."""

from __future__ import annotations

from collections.abc import Hashable, Sequence

MIN_STRIP = 128


def max_edit_distance(
    first_length: int, second_length: int, min_similarity: float
) -> int:
    """Return the largest distance for which 1 - distance / max length >= `min_similarity`."""
    return int((1 - min_similarity) * max(first_length, second_length) + 1e-9)


def is_similar(
    first: Sequence[Hashable], second: Sequence[Hashable], min_similarity: float
) -> bool:
    """Return whether the edit similarity of two full sequences is at least `min_similarity`."""
    max_distance = max_edit_distance(len(first), len(second), min_similarity)
    max_matches = min(len(second), sum(map(set(second).__contains__, first)))
    if max(len(first), len(second)) - max_matches > max_distance:
        return False
    return banded_edit_distance(first, second, max_distance) <= max_distance


def banded_edit_distance(
    rows: Sequence[Hashable], columns: Sequence[Hashable], max_distance: int
) -> int:
    """Return the edit distance if it is at most `max_distance`, or else some value above that.

    Each column of the dynamic programming matrix is stored as two bit vectors, the positive and
    negative vertical deltas (Myers, "A Fast Bit-Vector Algorithm for Approximate String
    Matching", 1999). Columns are processed in strips, each restricted to the rows reachable by
    an alignment within `max_distance`.
    """
    length_diff = len(rows) - len(columns)
    if abs(length_diff) > max_distance or not columns:
        return abs(length_diff)
    band_margin = (max_distance - abs(length_diff)) // 2
    strip_width = max(MIN_STRIP, max_distance // 4)
    top = bottom = top_distance = vert_pos = vert_neg = 0
    for left in range(0, len(columns), strip_width):
        symbols = columns[left : left + strip_width]
        row_shift = max(0, left + min(length_diff, 0) - band_margin) - top
        dropped_mask = (1 << row_shift) - 1
        top_distance += (
            (vert_pos & dropped_mask).bit_count()
            - (vert_neg & dropped_mask).bit_count()
            + len(symbols)
        )
        top, overlap = top + row_shift, bottom - top - row_shift
        bottom = min(len(rows), left + len(symbols) + max(length_diff, 0) + band_margin)
        band_mask = (1 << bottom - top) - 1
        vert_pos = vert_pos >> row_shift | band_mask >> overlap << overlap
        vert_neg = vert_neg >> row_shift

        match_masks = dict.fromkeys(symbols, 0)
        for position, symbol in enumerate(rows[top:bottom]):
            if symbol in match_masks:
                match_masks[symbol] |= 1 << position
        for match_mask in map(match_masks.__getitem__, symbols):
            diag_zero = (
                ((match_mask & vert_pos) + vert_pos ^ vert_pos) | match_mask | vert_neg
            )
            horiz_pos = (vert_neg | (diag_zero | vert_pos) ^ band_mask) << 1 | 1
            vert_pos = (
                (diag_zero & vert_pos) << 1 | (diag_zero | horiz_pos) ^ band_mask
            ) & band_mask
            vert_neg = horiz_pos & diag_zero & band_mask
    return top_distance + vert_pos.bit_count() - vert_neg.bit_count()
