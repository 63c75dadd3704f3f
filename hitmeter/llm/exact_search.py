"""Exact top-k search that prunes candidates using coarse-to-fine segment statistics.

Split two vectors into segments of length L. With each segment's mean m and standard deviation s,

    |q - x|^2  >=  sum over segments of  L * ((m_q - m_x)^2 + (s_q - s_x)^2),

and shorter segments give a tighter bound (Hwang, Han and Ahn, "A Fast Nearest Neighbor Search
Algorithm by Nonlinear Embedding", 2012). The statistics preserve a vector's norm, so the same
inequality gives an upper bound on the inner product.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import IntegralType

from hitmeter.llm.vectors import (
    SearchResult,
    VectorTable,
    top_k_indices,
    to_matrix,
    search_in_blocks,
)

Metric = Literal["inner_product", "euclidean"]

# Widen bounds by this fraction of the squared norms so rounding never prunes a true top-k result.
ROUNDING_MARGIN = 1e-9


def exact_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    metric: Metric = "inner_product",
    segment_lengths: Sequence[int] = (16, 4, 2),
) -> DataFrame:
    """Return the top `k` candidates per query as `query_id`, `rank` (1-based), `vec_id`, `score`.

    Both inputs need `vec_id` and `embedding` columns. The score is the inner product or the
    negative squared distance. If both inputs hold integers, the score is an exact integer and
    a potential 64-bit overflow raises an error; otherwise it is a double. Ties are broken by
    ascending id, and self-matches are excluded. See `VectorTable.of` for which rows are included.
    Shorter vectors are zero-padded, and the result is empty if either input is empty.
    """
    if metric not in ("inner_product", "euclidean"):
        raise ValueError(f"unknown metric: {metric}")
    query_table = VectorTable.of(queries)
    candidate_table = VectorTable.of(candidates)
    width = max(query_table.width, candidate_table.width)
    element_types = (
        table.rows.schema["vector"].dataType.elementType
        for table in (query_table, candidate_table)
    )
    is_integral = all(
        isinstance(element_type, IntegralType) for element_type in element_types
    )
    dtype = np.int64 if is_integral else np.float64
    lengths = sorted(segment_lengths, reverse=True)

    def search_block(
        query_rows: pa.Table, candidate_rows: pa.Table
    ) -> Iterator[SearchResult]:
        query_block = _VectorBlock(query_rows, width, dtype, lengths)
        candidate_block = _VectorBlock(candidate_rows, width, dtype, lengths)
        if (
            is_integral
            and _score_magnitude_bound(query_block, candidate_block, metric) >= 2.0**63
        ):
            raise OverflowError("a score may not fit in 64 bits")
        for query_idx in range(len(query_block.ids)):
            yield _search_top_k(query_block, query_idx, candidate_block, k, metric)

    return search_in_blocks(
        query_table,
        candidate_table,
        search_block,
        k,
        "long" if is_integral else "double",
    )


def compute_segment_statistics(vectors: np.ndarray, length: int) -> np.ndarray:
    """Return each row's segment means and standard deviations, scaled to preserve its norm."""
    padded = np.pad(
        vectors.astype(np.float64), ((0, 0), (0, -vectors.shape[1] % length))
    )
    segments = padded.reshape(len(vectors), -1, length)
    return np.sqrt(length) * np.hstack([segments.mean(axis=2), segments.std(axis=2)])


class _VectorBlock:
    """A block of vectors with precomputed squared norms and coarse-to-fine segment statistics."""

    def __init__(
        self, rows: pa.Table, width: int, dtype: type, lengths: Sequence[int]
    ) -> None:
        self.ids = rows["vec_id"].to_numpy()
        self.vectors = to_matrix(rows["vector"], width, dtype)
        self.squares = np.square(self.vectors, dtype=np.float64).sum(axis=1)
        self.levels = [
            compute_segment_statistics(self.vectors, length) for length in lengths
        ]


def _score_magnitude_bound(
    query_block: _VectorBlock, block: _VectorBlock, metric: Metric
) -> float:
    norms = np.sqrt([query_block.squares.max(), block.squares.max()])
    return norms.prod() if metric == "inner_product" else norms.sum() ** 2


def _search_top_k(
    query_block: _VectorBlock,
    query_idx: int,
    block: _VectorBlock,
    k: int,
    metric: Metric,
) -> SearchResult:
    """Return the top `k` candidates in `block` for one query.

    At each level, score the `k` rows with the highest upper bounds exactly, then prune rows
    whose bound is below the lowest of those scores.
    """

    def compute_scores(rows: np.ndarray) -> np.ndarray:
        if metric == "inner_product":
            return (block.vectors[rows] * query_block.vectors[query_idx]).sum(axis=1)
        return -np.square(block.vectors[rows] - query_block.vectors[query_idx]).sum(
            axis=1
        )

    candidates = np.flatnonzero(block.ids != query_block.ids[query_idx])
    threshold = -np.inf
    for query_stats, candidate_stats in zip(query_block.levels, block.levels):
        if len(candidates) <= k:
            break
        squared_norms = block.squares[candidates] + query_block.squares[query_idx]
        upper_bounds = _products(candidate_stats, candidates, query_stats[query_idx])
        if metric == "euclidean":
            upper_bounds = 2 * upper_bounds - squared_norms
        threshold = max(
            threshold, compute_scores(candidates[top_k_indices(upper_bounds, k)]).min()
        )
        candidates = candidates[
            upper_bounds + ROUNDING_MARGIN * squared_norms >= threshold
        ]
    scores = compute_scores(candidates)
    top_indices = top_k_indices(scores, k)
    return block.ids[candidates[top_indices]], scores[top_indices]


def _products(matrix: np.ndarray, rows: np.ndarray, vector: np.ndarray) -> np.ndarray:
    # Indexing first copies the rows, so it is only faster once most have been pruned.
    return (
        (matrix @ vector)[rows]
        if 4 * len(rows) > len(matrix)
        else matrix[rows] @ vector
    )
