"""Per-key token bucket rate limiting.

While no messages are denied, a bucket's level can be derived from running sums. Messages are
scanned sequentially only from the first denial until the bucket has refilled. Hot keys are still
processed in parallel with exact results: their messages are split into chunks (the `piece`
column), each chunk is simulated from every possible start level, and the resulting transitions
are chained to find each chunk's actual start level.

Levels and costs are integers, measured in milliseconds of refill time.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import Any

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hitmeter.operators.scanning import scan_partitions
from hitmeter.scratch import materialize, materialize_with_metrics

# Pickle the scan functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TOTAL_COLUMNS = ("allowed_messages", "denied_messages", "allowed_hits", "denied_hits")
BUCKET_SCHEMA = (
    "tracking_key STRING, level BIGINT, level_ms BIGINT, allowed_messages BIGINT, "
    "denied_messages BIGINT, allowed_hits BIGINT, denied_hits BIGINT"
)
MESSAGE_ORDER = ("arrival_ms", "topic_partition", "message_offset", "hits")
STEP_ORDER = ("is_message", *MESSAGE_ORDER)
CHUNK_KEY = ("tracking_key", "piece")

# Simulating every start level costs several plain scans, so fewer chunks would give no speedup.
MIN_CHUNKS = 8
MESSAGES_BETWEEN_MERGES = 64


@dataclass(frozen=True)
class TokenBucket:
    """A token bucket that starts full with `capacity` tokens and refills one every `ms_per_token`.

    A message is allowed if its hits do not exceed the available tokens, and consumes that many.
    Negative hits refund tokens, and denied messages consume none. A key is split into chunks if
    it has at least `hot_messages` messages in one batch.
    """

    capacity: int = 100
    ms_per_token: int = 100
    hot_messages: int = 200_000

    @property
    def full(self) -> int:
        """The level of a full bucket."""
        return self.capacity * self.ms_per_token

    def apply(self, messages: DataFrame, buckets: DataFrame) -> DataFrame:
        """Return the updated bucket and this batch's `TOTAL_COLUMNS` for each key in `messages`.

        `messages` must be unique on `tracking_key` and `MESSAGE_ORDER`, with occurrence counts in
        `copies`. `buckets` holds each key's `level` as of `level_ms`; missing keys start full.
        """
        key_counts = messages.groupBy("tracking_key").agg(
            F.count("*").alias("messages")
        )
        # Materialize the hot keys so Spark knows they are small enough to broadcast.
        hot_keys, metrics = materialize_with_metrics(
            key_counts.filter(self._is_hot()), hot_messages=F.sum("messages")
        )
        start_levels = buckets.filter(F.isnotnull("tracking_key")).select(
            "tracking_key", "level", F.col("level_ms").alias("arrival_ms")
        )
        # Beyond these bounds a larger cost or refund has no further effect.
        clamped_hits = F.greatest(
            F.least("hits", F.lit(self.capacity + 1)), F.lit(-self.capacity)
        )
        chunks = messages.withColumns(
            {"cost": clamped_hits * self.ms_per_token, "piece": F.lit(0)}
        )
        if metrics["hot_messages"]:
            chunks, start_levels = self._split(
                chunks, start_levels, hot_keys, metrics["hot_messages"]
            )

        # Model each chunk's start level as a synthetic first step that consumes the deficit.
        initial_step = {
            "cost": self.full - F.col("level"),
            "copies": F.lit(1),
            "messages": F.lit(0),
        }
        steps = self._in_stretches(
            chunks.withColumn("messages", F.col("copies"))
            .unionByName(
                start_levels.withColumns(initial_step).drop("level"),
                allowMissingColumns=True,
            )
            .fillna(0)
        )
        chunk_results = self._decide_pieces(steps)
        if not metrics["hot_messages"]:
            return chunk_results.drop("piece")
        return chunk_results.groupBy("tracking_key").agg(
            F.max_by("level", "piece").alias("level"),
            F.max("level_ms").alias("level_ms"),
            *(F.sum(name).alias(name) for name in TOTAL_COLUMNS),
        )

    def _in_stretches(self, steps: DataFrame) -> DataFrame:
        """Add the bucket's `level` before each step, assuming every message is allowed.

        Denied messages consume nothing, so this is a lower bound on the actual level. Whenever it
        reaches capacity, a new segment (`stretch`) begins. Levels in a segment are exact up to
        the first step with insufficient tokens; that step and the rest of the segment are marked
        `contested`. `is_last` marks the last step of a chunk.
        """
        chunk_window, running_window = _build_chunk_windows()
        step_cost = F.col("cost") * F.col("copies")
        arrival_ms = F.col("arrival_ms")
        balance = arrival_ms - F.sum(step_cost).over(running_window) + step_cost
        last_depleted_segment = F.max(
            F.when(F.col("level") < step_cost, F.col("stretch"))
        ).over(running_window)
        return (
            steps.repartition(*CHUNK_KEY)
            .withColumn("is_message", F.col("messages") > 0)
            .withColumns(
                {
                    "balance": balance,
                    "is_last": F.isnull(F.lead("cost").over(chunk_window)),
                }
            )
            .withColumn("stretch", F.max("balance").over(running_window))
            .withColumn("level", self.full - (F.col("stretch") - F.col("balance")))
            .withColumn("contested", F.col("stretch").eqNullSafe(last_depleted_segment))
        )

    def _decide_pieces(self, steps: DataFrame) -> DataFrame:
        """Compute the final level and `TOTAL_COLUMNS` for each chunk that has messages.

        A chunk's last message is always scanned and carries the totals of the unscanned messages.
        Aggregating those separately would make Spark read and sort the steps a second time.
        """
        _, running_window = _build_chunk_windows()
        needs_scan = F.col("is_message") & (F.col("contested") | F.col("is_last"))
        unscanned_count = F.when(needs_scan, 0).otherwise(F.col("messages"))
        running_totals = {
            "cleared_messages": F.sum(unscanned_count).over(running_window),
            "cleared_hits": F.sum(unscanned_count * F.col("hits")).over(running_window),
        }
        return scan_partitions(
            steps.withColumns(running_totals)
            .filter(needs_scan)
            .sortWithinPartitions(*CHUNK_KEY, *STEP_ORDER)
            .select(
                *CHUNK_KEY,
                "stretch",
                "level",
                "arrival_ms",
                "cost",
                "copies",
                "hits",
                *running_totals,
            ),
            partial(_apply_token_bucket, self.full),
            f"piece BIGINT, {BUCKET_SCHEMA}",
        )

    def _is_hot(self) -> Column:
        return F.col("messages") >= self.hot_messages

    def _split(
        self,
        messages: DataFrame,
        start_levels: DataFrame,
        hot_keys: DataFrame,
        hot_message_count: int,
    ) -> tuple[DataFrame, DataFrame]:
        """Split the hot keys' messages into chunks and compute each chunk's start level.

        Chunk IDs start at 1, so a hot key's stored level stays in chunk 0, which has no messages.
        """
        # With more chunks than this, chaining them would take longer than scanning one.
        num_chunks = max(MIN_CHUNKS, math.isqrt(hot_message_count // self.full))
        # Range partitioning samples its bounds, so materialize to keep chunk assignments stable.
        chunks = materialize(
            messages.join(hot_keys, "tracking_key", "semi")
            .repartitionByRange(num_chunks, "tracking_key", *MESSAGE_ORDER)
            .withColumn("piece", F.spark_partition_id() + 1)
        )
        transitions = scan_partitions(
            chunks.repartitionById(num_chunks, "piece")
            .sortWithinPartitions(*CHUNK_KEY, *MESSAGE_ORDER)
            .select(*CHUNK_KEY, "arrival_ms", "cost", "copies"),
            partial(_compute_chunk_transitions, self.full),
            "tracking_key STRING, piece BIGINT, first_ms BIGINT, last_ms BIGINT, "
            "outcomes ARRAY<BIGINT>",
        )
        hot_start_levels = scan_partitions(
            transitions.join(start_levels.hint("merge"), "tracking_key", "left")
            .repartition("tracking_key")
            .sortWithinPartitions(*CHUNK_KEY)
            .select(
                *transitions.columns,
                F.coalesce("level", F.lit(self.full)),
                F.coalesce("arrival_ms", "first_ms"),
            ),
            partial(_resolve_chunk_start_levels, self.full),
            "tracking_key STRING, piece BIGINT, level BIGINT, arrival_ms BIGINT",
        )
        return (
            messages.join(hot_keys, "tracking_key", "anti").unionByName(chunks),
            start_levels.unionByName(hot_start_levels, allowMissingColumns=True),
        )


def _build_chunk_windows() -> tuple[WindowSpec, WindowSpec]:
    """Return the ordered window over a chunk's steps and its running (cumulative) variant."""
    chunk_window = Window.partitionBy(*CHUNK_KEY).orderBy(*STEP_ORDER)
    return chunk_window, chunk_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def _apply_token_bucket(full: int, rows: Iterator[tuple]) -> Iterator[tuple]:
    """Scan each segment from its first row's level; yield each chunk's final level and totals."""
    for (key, chunk_id), steps in groupby(rows, itemgetter(0, 1)):
        level = level_ms = prev_segment = None
        allowed_messages = denied_messages = allowed_hits = denied_hits = 0
        for step in steps:
            (
                _,
                _,
                segment,
                level_before,
                arrival_ms,
                cost,
                copies,
                hits,
                cleared_messages,
                cleared_hits,
            ) = step
            if segment == prev_segment:
                level_before = level + arrival_ms - level_ms
            level, allowed = _consume_tokens(level_before, cost, copies, full, min)
            level_ms, prev_segment = arrival_ms, segment
            allowed_messages += allowed
            allowed_hits += allowed * hits
            denied_messages += copies - allowed
            denied_hits += (copies - allowed) * hits
        allowed_messages += cleared_messages
        allowed_hits += cleared_hits
        totals = allowed_messages, denied_messages, allowed_hits, denied_hits
        yield chunk_id, key, level, level_ms, *totals


def _compute_chunk_transitions(full: int, rows: Iterator[tuple]) -> Iterator[tuple]:
    """Yield each chunk's end level for every possible start level."""
    for (key, chunk_id), messages in groupby(rows, itemgetter(0, 1)):
        levels = level_indices = np.arange(full + 1)
        first_ms = last_ms = None
        for i, (_, _, arrival_ms, cost, copies) in enumerate(messages):
            if first_ms is None:
                first_ms = last_ms = arrival_ms
            levels, _ = _consume_tokens(
                levels + (arrival_ms - last_ms), cost, copies, full, np.minimum
            )
            last_ms = arrival_ms
            if i % MESSAGES_BETWEEN_MERGES == 0:
                # Levels converge quickly, so deduplicate them to simulate each only once.
                levels, inverse = np.unique(levels, return_inverse=True)
                level_indices = inverse[level_indices]
        yield key, chunk_id, first_ms, last_ms, levels[level_indices]


def _resolve_chunk_start_levels(full: int, rows: Iterator[tuple]) -> Iterator[tuple]:
    """Chain each hot key's transitions and yield the level at each chunk's first message."""
    for key, chunks in groupby(rows, itemgetter(0)):
        level = level_ms = None
        for (
            _,
            chunk_id,
            first_ms,
            last_ms,
            end_levels,
            stored_level,
            stored_ms,
        ) in chunks:
            if level is None:
                level, level_ms = stored_level, stored_ms
            level = min(level + first_ms - level_ms, full)
            yield key, chunk_id, level, first_ms
            level, level_ms = int(end_levels[level]), last_ms


def _consume_tokens(
    level: Any, cost: int, copies: int, full: int, min_fn: Callable
) -> tuple[Any, Any]:
    """Apply `copies` identical messages and return the new level and the number allowed.

    `level` may be a scalar or an array.
    """
    level = min_fn(level, full)
    allowed = min_fn(level // cost, copies) if cost > 0 else copies
    return min_fn(level - cost * allowed, full), allowed
