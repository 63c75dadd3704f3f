"""Replay the request log through a sliding-window rate limiter.

A denied request consumes no capacity, so a decision can depend on earlier ones. However, a request
that would fit even if all earlier ones were allowed is always allowed, and a window sum identifies
these. Only the remaining *contested* requests are scanned in order, and that scan is distributed:

* A pair's scan state resets after one window without a contested request. This splits its
  contested requests into *bursts*, which are evaluated independently.
* A burst too large for one task is split by time into chunks, which are evaluated in successive
  *waves*. Each chunk carries the hits allowed in its last window over to the next.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hitmeter.files import write_and_read
from hitmeter.functions.ticks import HOUR_MS, floor_div, floor_to
from hitmeter.operators.limits import join_limits
from hitmeter.operators.ordered import explode_ticks, merge_intervals
from hitmeter.operators.request_log import PAIR_COLUMNS
from hitmeter.operators.scanning import scan_partitions
from hitmeter.operators.windows import partition_by_time_span
from hitmeter.scratch import (
    materialize,
    materialize_with_metrics,
    create_scratch_folder,
)
from hitmeter.settings import DEFAULT_WINDOW_MS

REQUESTS_PER_CHUNK = 2_000_000
# This step size produces time spans of a few minutes.
SPAN_STEP_MS = 100


def enforce_sliding_limit(
    requests: DataFrame,
    accounts: DataFrame,
    limits: DataFrame,
    window_ms: int = DEFAULT_WINDOW_MS,
    requests_per_chunk: int = REQUESTS_PER_CHUNK,
) -> DataFrame:
    """Return whether each request is `allowed`, with the prior `used_hits` in its pair's window.

    Requests are evaluated in order of event time and id, and pairs without a limit are excluded.
    A request is allowed if it fits within the limit or has no cost.
    """
    with_limits = join_limits(requests, accounts, limits)
    marked = materialize(_mark_contested(with_limits, window_ms))
    decisions = _decide_contested(
        marked.filter("contested"), window_ms, requests_per_chunk
    )
    with_decisions = marked.join(decisions, "request_id", "left").fillna(
        {"allowed": True}
    )
    partitioned = partition_by_time_span(
        with_decisions, PAIR_COLUMNS, "event_ms", window_ms, SPAN_STEP_MS
    )
    used_hits = _sum_prior_hits(F.when(F.col("allowed"), F.col("hits")), window_ms)
    return (
        partitioned.withColumn("used_hits", used_hits)
        .filter(F.col("event_ms") >= F.col("span_ms"))
        .select("request_id", "allowed", "used_hits")
    )


def _mark_contested(requests: DataFrame, window_ms: int) -> DataFrame:
    """Add the `contested` flag and `room`, the window capacity left after uncontested requests."""
    hits, limit = F.col("hits"), F.col("window_hits")
    # Look back two windows: whether a window's requests are contested depends on the previous one.
    return (
        partition_by_time_span(
            requests, PAIR_COLUMNS, "event_ms", 2 * window_ms, SPAN_STEP_MS
        )
        .withColumn(
            "contested", (hits > 0) & (_sum_prior_hits(hits, window_ms) + hits > limit)
        )
        .withColumn(
            "room",
            limit - _sum_prior_hits(F.when(~F.col("contested"), hits), window_ms),
        )
        .filter(F.col("event_ms") >= F.col("span_ms"))
        .select(*PAIR_COLUMNS, "event_ms", "request_id", "hits", "contested", "room")
    )


def _sum_prior_hits(hits: Column, window_ms: int) -> Column:
    """Sum `hits` over the earlier requests in each request's window, within a time span."""
    span_window = Window.partitionBy(*PAIR_COLUMNS, "span_ms")
    prior_rows = span_window.orderBy("event_ms", "request_id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    expired_rows = span_window.orderBy("event_ms").rangeBetween(
        Window.unboundedPreceding, -window_ms
    )
    return F.zeroifnull(F.sum(hits).over(prior_rows)) - F.zeroifnull(
        F.sum(hits).over(expired_rows)
    )


def _decide_contested(
    requests: DataFrame, window_ms: int, requests_per_chunk: int
) -> DataFrame:
    with_slots = requests.withColumn("slot_ms", floor_to("event_ms", window_ms))
    # Filter explicitly: the join would add this filter to one side only, preventing shuffle reuse.
    with_slots = with_slots.filter(F.isnotnull("slot_ms"))
    bursts = _find_bursts(with_slots, window_ms)
    labelled = _split_into_chunks(with_slots, bursts, window_ms, requests_per_chunk)
    chunks, metrics = materialize_with_metrics(
        labelled, "wave", last_wave=F.max("wave")
    )
    if not metrics["last_wave"]:
        return _decide_wave(chunks, window_ms)

    folder = create_scratch_folder(requests.sparkSession)
    carryover = chunks.limit(0)
    for wave in range(metrics["last_wave"] + 1):
        wave_requests = chunks.filter(F.col("wave") == wave)
        decisions = _decide_wave(
            wave_requests.unionByName(carryover, allowMissingColumns=True), window_ms
        )
        allowed = write_and_read(decisions, f"{folder}/wave={wave}").filter("allowed")
        carryover = (
            wave_requests.filter("outlasts_piece")
            .join(allowed, "request_id")
            .groupBy("burst", "event_ms")
            .agg(F.sum("hits").alias("hits"))
        )
    return requests.sparkSession.read.parquet(folder).drop("wave")


def _find_bursts(requests: DataFrame, window_ms: int) -> DataFrame:
    """Sessionize each pair's requests into burst intervals, identified by minimum request id."""
    # A full-window gap cannot fit inside one slot, so each slot belongs to a single burst.
    slots = requests.groupBy(*PAIR_COLUMNS, "slot_ms").agg(
        F.min("event_ms").alias("from_ms"),
        (F.max("event_ms") + window_ms).alias("to_ms"),
        F.count("*").alias("requests"),
        F.min("request_id").alias("burst"),
    )
    return merge_intervals(
        slots, PAIR_COLUMNS, {"requests": F.sum, "burst": F.min}, HOUR_MS
    )


def _split_into_chunks(
    requests: DataFrame, bursts: DataFrame, window_ms: int, requests_per_chunk: int
) -> DataFrame:
    """Label each request with its `burst` and the `wave` of its chunk."""
    num_chunks = F.ceil(F.col("requests") / requests_per_chunk)
    chunk_ms = F.greatest(
        F.ceil((F.col("to_ms") - F.col("from_ms")) / num_chunks), F.lit(window_ms)
    )
    slot_bounds = (floor_to("from_ms", window_ms), floor_to("to_ms", window_ms))
    burst_slots = explode_ticks(
        bursts.withColumn("piece_ms", chunk_ms), window_ms, "slot_ms", slot_bounds
    )
    elapsed_ms = F.col("event_ms") - F.col("from_ms")
    wave = floor_div(elapsed_ms, F.col("piece_ms"))
    # Force a sort-merge join: Spark estimates exploded rows at their input size and would broadcast them.
    return requests.join(burst_slots.hint("merge"), [*PAIR_COLUMNS, "slot_ms"]).select(
        "burst",
        "event_ms",
        "request_id",
        "hits",
        "room",
        (floor_div(elapsed_ms + window_ms, F.col("piece_ms")) > wave).alias(
            "outlasts_piece"
        ),
        wave.alias("wave"),
    )


def _decide_wave(chunks: DataFrame, window_ms: int) -> DataFrame:
    """Evaluate one wave. Rows without a `request_id` carry hits allowed by an earlier wave."""

    def decide_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, burst_rows in groupby(rows, itemgetter(0)):
            # Hits in the same millisecond share an entry, so the window length bounds the queue size.
            used_hits, window_queue = 0, deque()
            for _, event_ms, hits, is_carryover, request_id, capacity in burst_rows:
                while window_queue and window_queue[0][0] <= event_ms - window_ms:
                    used_hits -= window_queue.popleft()[1]
                allowed = is_carryover or used_hits + hits <= capacity
                if not is_carryover:
                    yield request_id, allowed
                if allowed:
                    used_hits += hits
                    if window_queue and window_queue[-1][0] == event_ms:
                        hits += window_queue.pop()[1]
                    window_queue.append((event_ms, hits))

    sorted_requests = (
        chunks.repartition("burst")
        .sortWithinPartitions("burst", "event_ms", "request_id")
        .select(
            "burst", "event_ms", "hits", F.isnull("request_id"), "request_id", "room"
        )
        .fillna(0)
    )
    return scan_partitions(
        sorted_requests, decide_partition, "request_id BIGINT, allowed BOOLEAN"
    )
