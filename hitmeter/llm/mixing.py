"""Resample sources to target weights using pivotal sampling (dependent rounding).

To reach its target, a source needs a fractional number of copies of each document. Rounding each
document independently would add random error to the total. Pivotal sampling instead pairs two
fractions and randomly transfers weight, measured in words, between them until one is 0 or 1. This
preserves each document's expected copy count and the pair's total word count (Deville and Tillé,
"Unequal Probability Sampling Without Replacement Through a Splitting Method", 1998).

Rounding runs as a tree reduction over small random groups. Each group passes one residual
fraction to the next level, so a source of any size is distributed across all tasks. Only
DataFrame functions are used.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hitmeter.llm.partitioning import materialize_for_join, salt_hot_keys
from hitmeter.scratch import materialize, materialize_with_metrics

WHITESPACE = " \t\n\v\f\r"
WORD_AND_SPACE_PATTERN = r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*"
FAN_IN = 64
LOSSLESS_JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


class SourceMixer:
    """Resamples a table of `doc_id`, `source` and `text`, reusing its statistics across mixes.

    A document's size is its word count, or 0 for null text. A null source is treated as a regular
    source, and null IDs are allowed. Every row gets its own copy count, including duplicates.
    Results depend on the rows and the seed, not on row order or partitioning. Empty input produces
    empty results.
    """

    def __init__(self, documents: DataFrame) -> None:
        self._documents = documents
        size = _word_count("text")
        rows = materialize(
            documents.select(
                "source", "doc_id", *_fingerprints(documents), size.alias("size")
            )
        )
        duplicate_keys = rows.groupBy("unit").count().filter("count > 1")
        duplicate_keys, metrics = materialize_with_metrics(
            duplicate_keys, crowds=F.count("*")
        )
        self._crowds = duplicate_keys if metrics["crowds"] else None
        self._units = self._one_per_unit(rows)
        if metrics["crowds"]:
            self._units = materialize(self._units)
        self._sources = materialize(
            self._units.groupBy("source").agg(
                F.sum("size").alias("source_size"), F.count("*").alias("units")
            )
        )

    def cyclic_weights(self, cycle: Sequence[float]) -> DataFrame:
        """Assign the weights in `cycle` round-robin to sources sorted by code point, nulls last."""
        by_name = F.col("source").asc_nulls_last()
        partitioned = materialize(
            self._sources.repartitionByRange(by_name).select(
                "source", F.spark_partition_id().alias("part")
            )
        )
        prior = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
        offsets = partitioned.groupBy("part").agg(
            F.sum(F.count("*")).over(prior).alias("before")
        )
        index = F.zeroifnull("before") + F.col("place_in_part") - 1
        return (
            partitioned.withColumn(
                "place_in_part",
                F.row_number().over(Window.partitionBy("part").orderBy(by_name)),
            )
            .join(offsets, "part")
            .select(
                "source",
                F.lit(list(map(float, cycle)))[index % len(cycle)].alias("weight"),
            )
        )

    def plan(
        self, weights: DataFrame, share: float = 1.0, max_copies: int = 3, seed: int = 0
    ) -> DataFrame:
        """Compute the number of copies of each row.

        A budget of `share` times the total word count is allocated to sources in proportion to
        their `weight` in `weights`. Sources without a positive weight get nothing; if a source has
        several weights, the maximum is used. Each `target` is capped at `max_copies` times the
        `source_size`, and the excess is redistributed by weight. The sum of `taken` for a source
        differs from its target by at most half a document.
        """
        return self._rounded(weights, share, max_copies, seed).select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (F.col("copies") * F.col("size")).alias("taken"),
            "source",
            "copies",
        )

    def mix(
        self, weights: DataFrame, share: float = 1.0, max_copies: int = 3, seed: int = 0
    ) -> DataFrame:
        """Return the input rows with all their columns, replicated according to `plan`."""
        rounded = self._rounded(weights, share, max_copies, seed)
        plan = materialize_for_join(
            rounded.filter("copies > 0").select("doc_id", "unit", "copies")
        )
        rows = self._documents.select(
            F.struct("*").alias("row"), *_fingerprints(self._documents)
        )
        rows = self._one_per_unit(rows).withColumnRenamed("unit", "key")
        join_cond = (F.col("key") == F.col("unit")) & F.col("row.doc_id").eqNullSafe(
            plan.doc_id
        )
        return (
            rows.join(plan, join_cond)
            .transform(_replicate_rows, F.col("copies"))
            .select("row.*")
        )

    def _one_per_unit(self, rows: DataFrame) -> DataFrame:
        """Make `unit` unique by salting duplicate keys with `rest` and a sequence number."""
        if self._crowds is None:
            return rows.drop("rest")
        return salt_hot_keys(rows, self._crowds, "unit", also=["rest"]).drop("rest")

    def _targets(self, weights: DataFrame, share: float, max_copies: int) -> DataFrame:
        """Compute word targets by water-filling: uncapped sources absorb the remaining budget."""
        lookup = weights.groupBy(F.col("source").alias("name")).agg(
            F.max("weight").alias("weight")
        )
        sources = materialize(
            self._sources.join(
                lookup, F.col("source").eqNullSafe(F.col("name")), "left"
            )
            .withColumn(
                "weight", F.greatest(F.col("weight").cast("double"), F.lit(0.0))
            )
            .drop("name")
        )
        weight = F.col("weight")
        cap = F.col("source_size") * max_copies
        scale, prev_num_capped = 0.0, -1
        while True:
            is_capped = weight * scale >= cap
            words, num_capped, capped_words, uncapped_weight = sources.agg(
                F.zeroifnull(F.sum("source_size")),
                F.count_if(is_capped),
                F.zeroifnull(F.sum(F.when(is_capped, cap))),
                F.sum(F.when(~is_capped, weight)),
            ).first()
            if num_capped <= prev_num_capped or not uncapped_weight:
                return sources.withColumn(
                    "target", F.least(weight * scale, cap.cast("double"))
                )
            scale = (share * words - capped_words) / uncapped_weight
            prev_num_capped = num_capped

    def _rounded(
        self, weights: DataFrame, share: float, max_copies: int, seed: int
    ) -> DataFrame:
        """Return every sampling unit with its `copies` rounded to an integer."""
        targets = self._targets(weights, share, max_copies).withColumnRenamed(
            "source", "name"
        )
        expected_copies = F.zeroifnull(F.try_divide("target", "source_size"))
        num_leaves = F.ceil(F.col("units") / FAN_IN)
        pending = self._units.join(
            targets, F.col("source").eqNullSafe(F.col("name"))
        ).select(
            *self._units.columns,
            "source_size",
            "target",
            F.floor(expected_copies).alias("copies"),
            (expected_copies - F.floor(expected_copies)).alias("fraction"),
            F.pmod(F.xxhash64("unit", F.lit(seed)), num_leaves).alias("node"),
        )
        num_nodes = targets.agg(F.max(num_leaves)).first()[0] or 1
        resolved = []
        while num_nodes:
            level = materialize(
                _pivotal_sample_groups(pending, F.lit([seed, len(resolved)]))
            )
            resolved.append(level.filter(~F.col("survives")).drop("survives"))
            parent = F.floor(F.col("node") / FAN_IN)
            pending = (
                level.filter("survives").drop("survives").withColumn("node", parent)
            )
            num_nodes = math.ceil(num_nodes / FAN_IN) if num_nodes > 1 else 0
        # Round each source's final residual fraction to the nearest integer.
        return reduce(DataFrame.unionByName, resolved, pending).withColumn(
            "copies", F.col("copies") + F.round("fraction").cast("bigint")
        )


def _word_count(text_col: str) -> Column:
    """Count words by replacing each with one character and measuring the result.

    `regexp_count` would allocate an object per word, using many times the text's size in memory.
    """
    markers = F.ltrim(
        F.regexp_replace(text_col, WORD_AND_SPACE_PATTERN, "w"), F.lit(WHITESPACE)
    )
    return F.zeroifnull(F.octet_length(markers)).cast("bigint")


def _fingerprints(documents: DataFrame) -> list[Column]:
    """Return two hash columns: `unit` for source, ID and text, and `rest` for all but text."""
    unit_hash = F.xxhash64(
        "source", "doc_id", "text", F.isnull("source"), F.isnull("text")
    )
    # Serialize to JSON because map columns cannot be hashed directly.
    metadata_json = F.to_json(
        F.struct(documents["*"]).dropFields("text"), LOSSLESS_JSON_OPTIONS
    )
    return [unit_hash.alias("unit"), F.xxhash64(metadata_json).alias("rest")]


def _replicate_rows(rows: DataFrame, times: Column, stride: int = 1_024) -> DataFrame:
    """Repeat each row `times` times (must be >= 1), exploding in chunks to bound array size."""
    start = F.col("_first")
    return (
        rows.withColumn("_first", F.explode(F.sequence(F.lit(1), times, F.lit(stride))))
        .withColumn(
            "_each", F.explode(F.sequence(start, F.least(times, start + stride - 1)))
        )
        .drop("_first", "_each")
    )


def _pivotal_sample_groups(units: DataFrame, salt: Column) -> DataFrame:
    """Run pivotal sampling per source and `node`, flagging the one unresolved unit as `survives`.

    Units are processed largest first, so the residual fraction tends to belong to a small unit.
    """
    # Give empty units a small nonzero weight so they are rounded like any other unit.
    words = F.greatest("size", F.lit(1e-3)).alias("words")
    groups = units.groupBy("source", "node").agg(
        F.sort_array(F.collect_list(F.struct(words, *units.columns)), asc=False).alias(
            "units"
        )
    )

    def build_candidate(unit: Column, index: Column) -> Column:
        random_draw = F.shiftrightunsigned(F.xxhash64(unit.unit, salt), 11) / 2.0**53
        return _share_struct(index, unit.fraction, unit.words).withField(
            "chance", random_draw
        )

    candidates = F.transform("units", build_candidate)
    initial = F.get(candidates, 0).dropFields("chance")
    shares = F.aggregate(
        F.slice(candidates, 2, F.size("units")), F.array(initial), _pivotal_step
    )
    outcomes = F.transform(
        shares,
        lambda share, position: F.get("units", share.place)
        .withField("fraction", share.fraction)
        .withField("survives", position == 0)
        .dropFields("words"),
    )
    return groups.select(F.inline(outcomes))


def _share_struct(index: Column, fraction: Column, words: Column) -> Column:
    return F.struct(
        index.alias("place"), fraction.alias("fraction"), words.alias("words")
    )


def _pivotal_step(shares: Column, newcomer: Column) -> Column:
    """Apply one pivotal update to `newcomer` and the unresolved first element of `shares`."""
    pivot = F.get(shares, 0)

    def max_transfer(src: Column, dst: Column) -> Column:
        return F.least(src.fraction * src.words, (1 - dst.fraction) * dst.words)

    def transfer(src: Column, dst: Column) -> Column:
        surplus = src.fraction * src.words - (1 - dst.fraction) * dst.words
        dst_full = [(src, surplus / src.words), (dst, F.lit(1.0))]
        src_empty = [(dst, 1 + surplus / dst.words), (src, F.lit(0.0))]
        dst_full_shares, src_empty_shares = (
            F.array(
                *(
                    _share_struct(unit.place, fraction, unit.words)
                    for unit, fraction in outcome
                )
            )
            for outcome in (dst_full, src_empty)
        )
        return F.when(surplus >= 0, dst_full_shares).otherwise(src_empty_shares)

    # Choose the direction with probabilities that make the expected transfer zero.
    gain = max_transfer(newcomer, pivot)
    loss = max_transfer(pivot, newcomer)
    pivot_gains = newcomer.chance * (gain + loss) < loss
    pair = F.when(pivot_gains, transfer(newcomer, pivot)).otherwise(
        transfer(pivot, newcomer)
    )
    return F.concat(pair, F.slice(shares, 2, F.size(shares)))
