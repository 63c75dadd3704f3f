"""Shared utilities for both vector searches: validation, block partitioning and top-k ranking."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hitmeter.llm.arrays import flatten_lists, sizes_to_group_ids, concat_ranges
from hitmeter.llm.partitioning import choose_partition_count
from hitmeter.scratch import materialize_with_metrics
from hitmeter.shipping import ship_package

MAX_BLOCK_COMPONENTS = 1 << 21
MIN_QUERIES_PER_BLOCK = 64

# The ids and scores of one query's top candidates.
SearchResult = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class VectorTable:
    """Materialized `vector` rows keyed by `vec_id`, with their count and maximum dimension."""

    rows: DataFrame
    count: int
    width: int

    @classmethod
    def of(cls, vectors: DataFrame, allow_zero: bool = True) -> VectorTable:
        """Validate, deduplicate and materialize a DataFrame with `vec_id` and `embedding`.

        Rows with a null id, a null vector, or a null or non-finite component are dropped. For
        duplicate ids, the lexicographically greatest vector is kept. Other columns are ignored.
        """
        vector = F.col("embedding")
        is_valid = F.col("vec_id").isNotNull() & F.forall(vector, is_finite)
        if not allow_zero:
            is_valid &= F.exists(vector, lambda component: component != 0)
        valid_df, metrics = materialize_with_metrics(
            vectors.filter(is_valid)
            .groupBy(F.col("vec_id").cast("bigint").alias("vec_id"))
            .agg(F.max(vector).alias("vector")),
            count=F.count("*"),
            width=F.max(F.size("vector")),
        )
        return cls(valid_df, metrics["count"], metrics["width"] or 1)


def is_finite(number: Column) -> Column:
    """Check that a number is neither infinite nor NaN. Spark orders NaN above infinity."""
    return F.abs(number.cast("double")) < math.inf


def to_matrix(
    column: pa.Array | pa.ChunkedArray, width: int, dtype: type
) -> np.ndarray:
    """Convert a column of vectors to a matrix, zero-padding short vectors to `width`."""
    sizes, values = flatten_lists(column)
    matrix = np.zeros((len(sizes), width), dtype)
    matrix[sizes_to_group_ids(sizes), concat_ranges(0, sizes)] = values
    return matrix


def top_k_indices(scores: np.ndarray, count: int) -> np.ndarray:
    """Return the ascending indices of the `count` highest scores. Ties go to the lower index."""
    if len(scores) <= count:
        return np.arange(len(scores))
    threshold = np.partition(scores, -count)[-count]
    mask = scores > threshold
    mask[np.flatnonzero(scores == threshold)[: count - np.count_nonzero(mask)]] = True
    return np.flatnonzero(mask)


def search_in_blocks(
    queries: VectorTable,
    candidates: VectorTable,
    search_fn: Callable[[pa.Table, pa.Table], Iterable[SearchResult]],
    k: int,
    score_type: str,
) -> DataFrame:
    """Search every pair of query and candidate blocks, and return the top `k` for each query.

    `search_fn` takes two blocks of bounded size, with candidates sorted by id, and returns one
    result per query in order. Nothing is broadcast, and each pair emits at most `k` rows per query.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = candidates.rows.sparkSession
    ship_package(spark)
    rows_per_block = max(
        1, MAX_BLOCK_COMPONENTS // max(queries.width, candidates.width, 64)
    )
    num_candidate_blocks = max(1, math.ceil(candidates.count / rows_per_block))
    blocks_for_parallelism = math.ceil(
        2 * spark.sparkContext.defaultParallelism / num_candidate_blocks
    )
    num_query_blocks = max(
        1,
        math.ceil(queries.count / rows_per_block),
        min(blocks_for_parallelism, queries.count // MIN_QUERIES_PER_BLOCK),
    )
    num_tiles = num_query_blocks * num_candidate_blocks

    def replicate_to_tiles(
        table: VectorTable, num_blocks: int, stride: int, other_stride: int
    ) -> DataFrame:
        first_tile = F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks)) * stride
        last_tile = first_tile + (num_tiles // num_blocks - 1) * other_stride
        tile = F.explode(
            F.sequence(first_tile, last_tile, F.lit(other_stride).cast("bigint"))
        )
        return table.rows.withColumn("tile", tile).repartition(
            choose_partition_count(spark, num_tiles), "tile"
        )

    def search_tile(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        results = (
            list(search_fn(query_block, candidate_block.sort_by("vec_id")))
            if candidate_block and query_block
            else []
        )
        query_ids = query_block["vec_id"].to_numpy()[: len(results)]
        empty = np.zeros(0, np.int64)
        return pa.table(
            {
                "query_id": np.repeat(
                    query_ids, np.array([len(ids) for ids, _ in results], np.int64)
                ),
                "vec_id": np.concatenate([empty, *(ids for ids, _ in results)]),
                "score": np.concatenate(
                    [empty.astype(score_type), *(scores for _, scores in results)]
                ),
            }
        )

    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        replicate_to_tiles(queries, num_query_blocks, num_candidate_blocks, 1)
        .groupBy("tile")
        .cogroup(
            replicate_to_tiles(
                candidates, num_candidate_blocks, 1, num_candidate_blocks
            ).groupBy("tile")
        )
        .applyInArrow(
            search_tile, f"query_id BIGINT, vec_id BIGINT, score {score_type}"
        )
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .filter(F.col("rank") <= k)
    )
