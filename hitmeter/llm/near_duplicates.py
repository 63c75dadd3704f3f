"""Near-duplicate clustering using Order MinHash, verified by banded alignment.

Two texts share an edge if any of their sketches match and their word shingle sequences meet the
edit similarity threshold. A cluster is a connected component of that graph. The components are
exact, although most candidate pairs in a bucket are never generated:

1. Collapse exact duplicates into one node.
2. Align every bucket member with the bucket's first member. This resolves all buckets whose
   members end up in a single cluster.
3. In the remaining buckets, keep only texts that share enough shingles with other clusters to
   gain an edge. This prunes large groups that only have a passage in common.
4. Compare each remaining text outside a bucket's largest cluster with all other members of the
   bucket, in tiles of bounded size.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitmeter.llm.alignment import is_similar
from hitmeter.llm.arrays import (
    to_numpy_views,
    flatten_lists,
    sizes_to_group_ids,
    concat_ranges,
    release_memory,
    slice_by_weight,
)
from hitmeter.llm.order_minhash import OrderMinHash, hashed_words
from hitmeter.llm.partitioning import materialize_for_join
from hitmeter.llm.texts import map_texts, text_or_empty
from hitmeter.operators.graphs import connected_components
from hitmeter.scratch import materialize

# Approximate size limits for each side of a tile.
TILE_WORDS = 500_000
TILE_TEXTS = 256


class NearDuplicates:
    """Near-duplicate clusters for a table of `doc_id` and `text`, computed on construction.

    Matching ignores case and spacing. Null and blank texts are all duplicates of each other, and
    texts shorter than a shingle match only if their words are identical. Clustering uses only the
    text, so IDs may be null or duplicated. Each cluster's leader is its smallest ID, nulls last.
    """

    def __init__(
        self,
        documents: DataFrame,
        similarity: float = 0.8,
        sketcher: OrderMinHash = OrderMinHash(),
        tile_words: int = TILE_WORDS,
    ) -> None:
        if not 0 < similarity <= 1:
            raise ValueError("need 0 < similarity <= 1")
        self._rows = documents.select(
            F.struct("*").alias("row"),
            F.unhex(F.md5(text_or_empty("text"))).alias("digest"),
        )
        texts = self._distinct_texts(sketcher)
        members = _pair_with_bucket_leader(texts)
        finder = _ComponentFinder(
            self._words_of(texts, members), similarity, sketcher, tile_words
        )
        roots = texts.select(
            F.col("node").alias("root"), F.col("first_id").alias("class_id")
        )
        self._texts = (
            texts.drop("buckets")
            .join(finder.roots(members).join(roots, "root"), "node", "left")
            .withColumn("leads", F.col("root").isNull())
        )

    def classes(self) -> DataFrame:
        """Return each row's `doc_id` and `class_id`, with a `keep` flag for cluster leaders."""
        class_id = F.when(F.col("leads"), F.col("first_id")).otherwise(
            F.col("class_id")
        )
        is_leader = F.col("leads") & F.col("doc_id").eqNullSafe(F.col("first_id"))
        return (
            self._rows.select("row.doc_id", "digest")
            .join(self._texts, "digest")
            .select("doc_id", class_id.alias("class_id"), is_leader.alias("keep"))
        )

    def deduplicated(self) -> DataFrame:
        """Return exactly one full row per cluster, even if its leader is duplicated."""
        is_leader = F.col("leads")
        first_id = F.col("first_id")
        # A unique ID identifies the leader's row, so only duplicate IDs need a row comparison.
        duplicate_ids = self._rows.groupBy("row.doc_id").count().filter("count > 1")
        duplicate_texts = materialize(
            self._texts.filter(~is_leader | (F.col("copies") > 1))
            .join(duplicate_ids, first_id.eqNullSafe(F.col("doc_id")), "left")
            .select(
                "digest",
                "first_id",
                "node",
                "leads",
                F.isnull("count").alias("id_is_unique"),
            )
        )
        is_selected = (
            is_leader & F.col("id_is_unique") & F.col("row.doc_id").eqNullSafe(first_id)
        )
        joined = self._rows.join(
            materialize_for_join(duplicate_texts), "digest", "left"
        )
        selected_rows = joined.filter(F.isnull("node") | is_selected)
        deduped_rows = self._first_rows(
            duplicate_texts.filter(is_leader & ~F.col("id_is_unique"))
        )
        return selected_rows.select("row.*").union(deduped_rows.select("row.*"))

    def _distinct_texts(self, sketcher: OrderMinHash) -> DataFrame:
        """Return one row per distinct text, with `node` IDs assigned in `first_id` order."""
        buckets = map_texts(sketcher.buckets, "ARRAY<BIGINT>", "row.text")
        return materialize(
            self._rows.select("row.doc_id", "digest", buckets.alias("buckets"))
            .groupBy("digest")
            .agg(
                F.min("doc_id").alias("first_id"),
                F.count("*").alias("copies"),
                F.any_value("buckets").alias("buckets"),
            )
            .orderBy(F.asc_nulls_last("first_id"), "digest")
            .withColumn("node", F.monotonically_increasing_id())
        )

    def _first_rows(self, texts: DataFrame, payload: Column | None = None) -> DataFrame:
        """Return each text's `node` with one full input `row`, or a `payload` derived from it."""
        keys = materialize_for_join(texts.select("digest", "first_id", "node"))
        same_text = self._rows.digest == keys.digest
        return (
            self._rows.join(
                keys, same_text & F.col("row.doc_id").eqNullSafe(keys.first_id)
            )
            .select("node", "row" if payload is None else payload)
            .dropDuplicates(["node"])
        )

    def _words_of(self, texts: DataFrame, members: DataFrame) -> DataFrame:
        """Return the hashed `words` of every node that shares a bucket with another node."""
        nodes = members.select(
            F.explode(F.array("node", "peer")).alias("node")
        ).distinct()
        words = map_texts(hashed_words, "ARRAY<INT>", "row.text").alias("words")
        return materialize(self._first_rows(texts.join(nodes, "node"), words))


def _pair_with_bucket_leader(texts: DataFrame) -> DataFrame:
    """Pair the smallest node in each `bucket`, as `peer`, with every other `node` in it."""
    members = texts.select("node", F.explode("buckets").alias("bucket"))
    bucket_leaders = materialize(
        members.groupBy("bucket")
        .agg(F.min("node").alias("peer"), F.count("*").alias("size"))
        .filter("size > 1")
        .drop("size")
    )
    return materialize(members.join(bucket_leaders, "bucket").filter("node != peer"))


class _ComponentFinder:
    """Finds connected components over verified edges, given the `words` of each `node`."""

    def __init__(
        self,
        words: DataFrame,
        similarity: float,
        sketcher: OrderMinHash,
        tile_words: int,
    ) -> None:
        self._words, self._tile_words = words, tile_words
        self._similarity = similarity
        self._sketcher = sketcher

    def roots(self, members: DataFrame) -> DataFrame:
        """Return the cluster `root` of every non-root `node`."""
        initial = _find_components(
            self._verified(members.select("node", "peer").distinct())
        )
        assignments = members.join(initial, "node", "left").select(
            "bucket", "node", F.coalesce("root", "node").alias("root")
        )
        unresolved = materialize(
            _filter_multi_root_groups(materialize(assignments), "bucket")
        )
        candidates = materialize(
            unresolved.join(self._may_link_further(unresolved), "node")
        )
        merged = _find_components(self._tile_links(candidates))
        remapped = initial.join(merged.toDF("root", "new_root"), "root", "left")
        return remapped.select(
            "node", F.coalesce("new_root", "root").alias("root")
        ).union(merged)

    def _verified(self, pairs: DataFrame) -> DataFrame:
        similarity = self._similarity
        to_shingles = self._sketcher.shingles

        def check_similarity(left: pa.Array, right: pa.Array) -> pa.Array:
            seq_pairs = zip(
                to_numpy_views(to_shingles(left)), to_numpy_views(to_shingles(right))
            )
            return pa.array(
                [is_similar(a.tolist(), b.tolist(), similarity) for a, b in seq_pairs]
            )

        return (
            pairs.join(self._words, "node")
            .join(self._words.toDF("peer", "peer_words"), "peer")
            .filter(
                _apply_in_slices(check_similarity, "BOOLEAN", "words", "peer_words")
            )
            .select("node", "peer")
        )

    def _may_link_further(self, unresolved: DataFrame) -> DataFrame:
        """Return the `node` and `size` of texts that share enough shingles with other clusters."""
        shingles = _apply_in_slices(self._sketcher.shingles, "ARRAY<BIGINT>", "words")
        nodes = unresolved.select("node", "root").distinct().join(self._words, "node")
        occurrences = nodes.select(
            "node", "root", F.explode_outer(shingles).alias("shingle")
        )
        num_shingles = F.greatest(
            F.size("words") - self._sketcher.shingle_words + 1, F.lit(1)
        )
        return (
            _filter_multi_root_groups(occurrences, "shingle")
            .groupBy("node")
            .agg(F.count("*").alias("shared"))
            .join(self._words.select("node", num_shingles.alias("size")), "node")
            .filter(F.col("shared") + 1e-6 >= self._similarity * F.col("size"))
            .drop("shared")
        )

    def _tile_links(self, members: DataFrame) -> DataFrame:
        """Find edges between cluster roots within each bucket.

        Each tile compares a subset of the nodes outside the largest cluster with a subset of all
        nodes in the bucket.
        """
        grids = materialize(
            members.groupBy("bucket", "root")
            .agg(
                F.sum(F.greatest("size", F.lit(self._tile_words // TILE_TEXTS))).alias(
                    "size"
                )
            )
            .groupBy("bucket")
            .agg(
                F.max_by("root", "size").alias("main"),
                F.ceil((F.sum("size") - F.max("size")) / self._tile_words).alias(
                    "rows"
                ),
                F.ceil(F.sum("size") / self._tile_words).alias("columns"),
            )
            .filter("rows > 0")
        )
        num_rows = F.col("rows")
        num_cols = F.col("columns")
        tile = F.col("tile")
        row = F.pmod(F.xxhash64("node"), num_rows)
        column = F.pmod(F.xxhash64("node"), num_cols)
        is_probe = F.col("root") != F.col("main")
        column_tiles = F.sequence(column, num_rows * num_cols - 1, num_cols)
        row_tiles = F.sequence(row * num_cols, (row + 1) * num_cols - 1)
        tiles = F.when(is_probe, F.array_union(column_tiles, row_tiles)).otherwise(
            column_tiles
        )
        similarity = self._similarity
        sketcher = self._sketcher
        return (
            members.join(grids, "bucket")
            .join(self._words, "node")
            .withColumn("tile", F.explode(tiles))
            .select(
                "bucket",
                "tile",
                "root",
                "words",
                (is_probe & (F.floor(tile / num_cols) == row)).alias("asks"),
                (tile % num_cols == column).alias("offered"),
            )
            .groupBy("bucket", "tile")
            .applyInArrow(
                lambda tile: _link_tile(tile, similarity, sketcher),
                "node BIGINT, peer BIGINT",
            )
        )


def _find_components(edges: DataFrame) -> DataFrame:
    return connected_components(edges).toDF("node", "root")


def _filter_multi_root_groups(df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose `key` has more than one distinct `root`."""
    keys = (
        df.groupBy(key)
        .agg((F.min("root") != F.max("root")).alias("mixed"))
        .filter("mixed")
    )
    return df.join(materialize_for_join(keys.select(key)), key, "left_semi")


def _apply_in_slices(
    func: Callable[..., pa.Array], return_type: str, *array_cols: str
) -> Column:
    """Apply `func` to array columns as an Arrow UDF, in slices of bounded element count."""

    def apply(*columns: pa.Array) -> pa.Array:
        sizes = sum(column.value_lengths().to_numpy() + 1 for column in columns)
        slices = slice_by_weight(sizes, TILE_WORDS)
        results = [
            func(*(column[row_slice] for column in columns)) for row_slice in slices
        ]
        release_memory()
        return pa.concat_arrays(results)

    return F.arrow_udf(apply, return_type)(*array_cols)


def _link_tile(tile: pa.Table, similarity: float, sketcher: OrderMinHash) -> pa.Table:
    """Return edges that merge clusters in a tile, skipping pairs already in the same cluster."""
    shingle_lists = sketcher.shingles(tile["words"])
    roots = tile["root"].to_numpy().copy()
    sequences, (sizes, shingles) = to_numpy_views(shingle_lists), flatten_lists(
        shingle_lists
    )
    text_ids = sizes_to_group_ids(sizes)
    postings = np.flatnonzero(tile["offered"].to_numpy()[text_ids])
    postings = postings[np.argsort(shingles[postings], kind="stable")]
    is_duplicate = (np.diff(shingles[postings]) == 0) & (
        np.diff(text_ids[postings]) == 0
    )
    postings = np.delete(postings, np.flatnonzero(is_duplicate))
    shingles = shingles[postings]
    text_ids = text_ids[postings]

    edges = []
    for probe in np.flatnonzero(tile["asks"].to_numpy()):
        probe_shingles, counts = np.unique(sequences[probe], return_counts=True)
        starts = np.searchsorted(shingles, probe_shingles)
        hits = np.searchsorted(shingles, probe_shingles, "right") - starts
        overlap = np.bincount(
            text_ids[concat_ranges(starts, hits)], np.repeat(counts, hits), len(sizes)
        )
        margins = overlap - similarity * np.maximum(sizes, sizes[probe]) + 1e-6
        candidates = np.flatnonzero((margins >= 0) & (roots != roots[probe]))
        for candidate in candidates[np.argsort(-margins[candidates])]:
            if roots[candidate] != roots[probe] and is_similar(
                sequences[probe].tolist(), sequences[candidate].tolist(), similarity
            ):
                edges.append((roots[probe], roots[candidate]))
                roots[roots == roots[probe]] = roots[candidate]
    return pa.table(
        list(np.array(edges, np.int64).reshape(-1, 2).T), names=["node", "peer"]
    )
