"""Approximate maximum inner product search using a permutation index.

Vectors with similar directions rank a fixed set of pivots in a similar order. Each vector is
stored with a ranking of its nearest pivots and added to those pivots' posting lists. A query
scans the posting lists of its own nearest pivots, ranks candidates by Spearman's footrule, and
reranks only the best with exact scores (Amato and Savino, "Approximate Similarity Search in
Metric Spaces Using Inverted Files", 2008).

The index is partitioned by vector rather than by pivot. Every block has its own inverted index,
so hot pivots do not cause task skew.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitmeter.llm.arrays import sizes_to_offsets, to_list_array
from hitmeter.llm.vectors import (
    SearchResult,
    VectorTable,
    top_k_indices,
    to_matrix,
    search_in_blocks,
)
from hitmeter.scratch import materialize
from hitmeter.shipping import ship_package

ROWS_PER_PRODUCT = 1_024
# Pivots above this cosine similarity would be redundant in every permutation.
MAX_PIVOT_COSINE = 0.9
# Rerank all rows that reach this fraction of the k-th best approximate score, regardless of count.
CANDIDATE_MARGIN = 0.5


@dataclass(frozen=True)
class PermutationIndex:
    """Unit-length `pivots` and all valid vectors, each with a `permutation` of `depth` pivots."""

    pivots: np.ndarray
    depth: int
    entries: VectorTable

    @classmethod
    def build(
        cls, vectors: DataFrame, pivots: int = 2_048, depth: int = 128, seed: int = 0
    ) -> PermutationIndex:
        """Build an index from a table with `vec_id` and `embedding` columns.

        Zero vectors and rows rejected by `VectorTable.of` are excluded. The pivots are normalized
        vectors from a sample of `pivots` rows, and only that sample is collected to the driver.
        Random unit vectors fill any shortfall and replace pivots too similar to an earlier one.
        """
        if not 0 < depth <= pivots < 2**15:
            raise ValueError("need 0 < depth <= pivots < 32768")
        table = VectorTable.of(vectors, allow_zero=False)
        sample = (
            table.rows.orderBy(F.xxhash64("vec_id", F.lit(seed)))
            .limit(pivots)
            .toArrow()
        )
        sampled = _normalize(to_matrix(sample["vector"], table.width, np.float64))
        sampled = sampled[
            ~np.tril(sampled @ sampled.T > MAX_PIVOT_COSINE, -1).any(axis=1)
        ]
        fallback = np.random.default_rng(seed).normal(
            size=(pivots - len(sampled), table.width)
        )
        pivot_vectors = np.vstack([sampled, _normalize(fallback)])
        return cls(
            pivot_vectors, depth, _with_permutations(table, pivot_vectors, depth)
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        rerank_share: float = 0.08,
        rerank_factor: int = 8,
    ) -> DataFrame:
        """Return the approximate top `k` per query: `query_id`, 1-based `rank`, `vec_id`, `score`.

        The score is the exact inner product in double precision. Each block reranks its top
        `rerank_share` of rows by footrule, with a minimum of `rerank_factor * k`. Rows within the
        candidate margin are also reranked, so near duplicates cannot exhaust the candidate budget.
        Ties are broken by smaller ID, and a query's own ID is excluded. Invalid queries return no
        rows, and short vectors are zero-padded.
        """
        pivot_count, depth = len(self.pivots), self.depth
        query_table = _with_permutations(
            VectorTable.of(queries, allow_zero=False), self.pivots, depth
        )
        width = max(query_table.width, self.entries.width)

        def search_block(
            query_batch: pa.Table, block: pa.Table
        ) -> Iterator[SearchResult]:
            ids = block["vec_id"].to_numpy()
            vectors = to_matrix(block["vector"], width, np.float64)
            index = InvertedFiles(
                to_matrix(block["permutation"], depth, np.int16), pivot_count
            )
            norms = np.linalg.norm(vectors, axis=1)
            min_candidates = 1 + max(
                k, rerank_factor * k, math.ceil(rerank_share * len(ids))
            )
            for query_id, query, permutation in zip(
                query_batch["vec_id"].to_numpy(),
                to_matrix(query_batch["vector"], width, np.float64),
                to_matrix(query_batch["permutation"], depth, np.int16),
            ):
                # Scale by the norm: footrule ignores magnitude, but the inner product does not.
                approx_scores = norms * (index.unrelated - index.footrule(permutation))
                candidates = _select_candidates(approx_scores, k, min_candidates)
                candidates = candidates[ids[candidates] != query_id]
                scores = np.einsum("ij,j->i", vectors.take(candidates, axis=0), query)
                top_k = top_k_indices(scores, k)
                yield ids[candidates[top_k]], scores[top_k]

        return search_in_blocks(query_table, self.entries, search_block, k, "double")


class InvertedFiles:
    """Per-block inverted index mapping each pivot to the rows that list it and its rank in each."""

    def __init__(self, permutations: np.ndarray, pivot_count: int) -> None:
        self._size, self._depth = permutations.shape
        postings = np.argsort(permutations, axis=None, kind="stable").astype(np.int32)
        offsets = sizes_to_offsets(
            np.bincount(permutations.ravel(), minlength=pivot_count)
        )[1:-1]
        self._rows = np.split(postings // self._depth, offsets)
        self._places = np.split((postings % self._depth).astype(np.int16), offsets)
        self._disjoint = self._depth * (self._depth + 1)
        # Expected footrule distance between two random permutations.
        self.unrelated = self._disjoint * (
            1 - (2 * self._depth + 1) / (3 * pivot_count)
        )

    def footrule(self, permutation: np.ndarray) -> np.ndarray:
        """Return each row's footrule distance from `permutation`, ranking unlisted pivots last.

        Disjoint permutations have the maximum distance. A shared pivot at ranks i and j reduces
        it by 2 * (depth - max(i, j)), so only the query pivots' posting lists need to be read.
        """
        pivots = permutation.tolist()
        postings = [self._rows[pivot] for pivot in pivots]
        ranks = np.concatenate([self._places[pivot] for pivot in pivots])
        query_ranks = np.repeat(
            np.arange(self._depth, dtype=np.int16), [len(p) for p in postings]
        )
        overlap = self._depth - np.maximum(ranks, query_ranks)
        return self._disjoint - 2 * np.bincount(
            np.concatenate(postings), overlap, self._size
        )


def recall(approximate: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of exact neighbors found by approximate search, or 1 if none exist."""
    keys = ["query_id", "vec_id"]
    joined = exact.select(keys).join(
        approximate.select(*keys, F.lit(1).alias("hit")), keys, "left"
    )
    return joined.agg(F.coalesce(F.avg(F.zeroifnull("hit")), F.lit(1.0))).first()[0]


def _select_candidates(
    approx_scores: np.ndarray, k: int, min_candidates: int
) -> np.ndarray:
    top_indices = top_k_indices(approx_scores, min_candidates)
    cutoff = approx_scores[
        top_indices[top_k_indices(approx_scores[top_indices], k + 1)]
    ].min()
    within_margin = np.flatnonzero(approx_scores >= CANDIDATE_MARGIN * cutoff)
    return within_margin if len(within_margin) > len(top_indices) else top_indices


def _normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _with_permutations(
    table: VectorTable, pivots: np.ndarray, depth: int
) -> VectorTable:
    ship_package(table.rows.sparkSession)
    width = max(table.width, pivots.shape[1])

    def find_nearest_pivots(vectors: pa.Array) -> pa.Array:
        permutations = []
        for start in range(0, len(vectors), ROWS_PER_PRODUCT):
            batch = to_matrix(vectors.slice(start, ROWS_PER_PRODUCT), width, np.float64)
            distances = -batch[:, : pivots.shape[1]] @ pivots.T
            nearest = np.argpartition(distances, depth - 1, axis=1)[:, :depth]
            order = np.take_along_axis(distances, nearest, axis=1).argsort(axis=1)
            permutations.append(
                np.take_along_axis(nearest, order, axis=1).astype(np.int16).ravel()
            )
        return to_list_array(np.full(len(vectors), depth), np.concatenate(permutations))

    permutation = F.arrow_udf(find_nearest_pivots, "ARRAY<SMALLINT>")("vector")
    return replace(
        table, rows=materialize(table.rows.withColumn("permutation", permutation))
    )
