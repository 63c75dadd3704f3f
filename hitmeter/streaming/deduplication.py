"""Streaming deduplication that meters each message once, despite repeated or delayed delivery.

Spark's streaming deduplication keeps an arbitrary copy, whereas the meter must count the
earliest. Copies are therefore buffered in the state store until their batch closes, and new
messages are then counted. Those that later micro-batches need for sliding sums or duplicate
detection are appended to plain Parquet. Messages in the same batch with nearby offsets share a
state row, since state overhead depends more on row count than on size.

All copies of a message share an event time, so they become stale together. This happens within
two windows, so older segments are deleted without being read. The exception is messages dated
more than one window in the future. They are stored separately and indefinitely, since a
duplicate may arrive at any time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hitmeter.files import Segments
from hitmeter.functions.ticks import floor_to
from hitmeter.operators.windows import compute_sliding_sum
from hitmeter.settings import DEFAULT_SETTINGS, MeterSettings, StreamSettings
from hitmeter.streaming.clock import (
    mask_rejected_messages,
    with_watermarked_clock,
    tumbling_window,
    window_end,
)
from hitmeter.streaming.lateness import start_with_side_output
from hitmeter.streaming.running import (
    cached,
    handle_if_any,
    read_watermark_ms,
    write_batch_output,
)

QUERY_ROLE = "deduplicated"
COUNTS_SCHEMA = "tracking_key STRING, tick_ms BIGINT, hit_count BIGINT"
OFFSETS_PER_STATE_ROW = 256
# Small relative to a task's row count, so a hot key's blocks are distributed evenly across tasks.
OFFSETS_PER_BLOCK = 4_096
# The offset comes first because it resolves most sort comparisons on its own.
MESSAGE_COLUMNS = [
    "message_offset",
    "topic_partition",
    "tracking_key",
    "payload",
    "event_ms",
    "hits",
]
COUNT_COLUMNS = ["tracking_key", "batch_ms", "hits"]
FIRST_COPY_SCHEMA = (
    "topic_partition INT, message_offset BIGINT, tracking_key STRING, payload STRING, "
    "event_ms BIGINT, hits BIGINT, batch_ms BIGINT"
)


def start_deduplicated_usage(
    messages: DataFrame,
    path: str,
    stream: StreamSettings,
    settings: MeterSettings = DEFAULT_SETTINGS,
) -> list[StreamingQuery]:
    """Start writing sliding sums that count each message once, from its first arrival.

    Duplicates have the same partition, offset, key and payload, regardless of receiver. Rows
    that arrive after their batch has closed go to the late-message side output.
    """
    spark = messages.sparkSession
    window_ms = settings.window_ms
    recent, future_dated = (
        Segments(spark, f"{stream.checkpoint}/first_copies/{kind}", FIRST_COPY_SCHEMA)
        for kind in ("recent", "dated_ahead")
    )
    is_future_dated = F.col("event_ms") > F.col("batch_ms") + window_ms
    offset = F.col("message_offset")

    def is_needed_for_dedup(watermark_ms: int) -> Column:
        """Return whether a message is recent enough that a duplicate would not be stale."""
        return F.col("event_ms") > watermark_ms - window_ms

    def is_needed_for_sums(watermark_ms: int) -> Column:
        """Return whether a message can still fall within an open tick's window."""
        return F.col("batch_ms") > watermark_ms - window_ms

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # Each segment is numbered by the watermark up to which its micro-batch closed batches.
        from_ms, to_ms = (
            read_watermark_ms(spark, stream, QUERY_ROLE, n)
            for n in (batch_id - 1, batch_id)
        )
        recent.forget(from_ms - 2 * window_ms)
        in_window = recent.read(from_ms - window_ms, to_ms).filter(
            is_needed_for_sums(from_ms)
        )

        def write_counts(unique_messages: DataFrame) -> None:
            is_closing_tick = F.col("tick_ms").between(from_ms + 1, to_ms)
            write_batch_output(
                compute_sliding_sum(unique_messages, settings).filter(is_closing_tick),
                path,
                batch_id,
            )

        def count_new_messages(
            df: DataFrame,
            _: int,
            min_offset: int,
            max_offset: int,
            has_future_dated: bool,
        ) -> None:
            stored = recent.read(before=to_ms).union(future_dated.read(before=to_ms))
            # A stored message with a null partition or offset never matches a later message.
            is_candidate = offset.between(min_offset, max_offset) & F.isnotnull(
                "topic_partition"
            )
            earliest = _keep_earliest_copy(
                df.unionByName(
                    stored.filter(is_needed_for_dedup(from_ms) & is_candidate)
                )
            )
            # Cache the full row only for messages that later micro-batches need.
            retained = F.when(
                is_needed_for_dedup(to_ms) | is_needed_for_sums(to_ms), F.struct("*")
            ).alias("kept")
            with cached(
                earliest.filter(F.col("batch_ms") > from_ms).select(
                    *COUNT_COLUMNS, retained
                )
            ) as new_messages:
                recent.add(
                    to_ms, new_messages.filter(F.isnotnull("kept")).select("kept.*")
                )
                if has_future_dated:
                    future_dated.add(
                        to_ms,
                        recent.read(from_ms).filter(is_future_dated).hint("rebalance"),
                    )
                # A union uses its left side's session config. The stream's config keeps the sums
                # spread across tasks; coalescing by their small shuffle size would leave too few.
                write_counts(
                    new_messages.drop("kept").union(in_window.select(*COUNT_COLUMNS))
                )

        handle_if_any(
            batch,
            batch_id,
            count_new_messages,
            [F.min(offset), F.max(offset), F.max(is_future_dated)],
        )
        # An empty micro-batch writes no segment, but can still close ticks.
        if to_ms > from_ms and recent.last_number() != to_ms:
            write_counts(in_window)

    offset_bucket = floor_to(offset, OFFSETS_PER_STATE_ROW).alias("from_offset")
    accepted = F.when(F.isnotnull("batch_ms"), F.struct(*MESSAGE_COLUMNS))
    finalized_messages = (
        with_watermarked_clock(mask_rejected_messages(messages, settings), stream)
        .groupBy(
            offset_bucket, "topic_partition", tumbling_window(stream, settings.slide_ms)
        )
        .agg(F.collect_set(accepted).alias("copies"))
        .select(F.inline("copies"), window_end(stream).alias("batch_ms"))
    )
    return [
        start_with_side_output(
            finalized_messages,
            messages,
            process_batch,
            stream,
            QUERY_ROLE,
            settings.slide_ms,
        )
    ]


def _keep_earliest_copy(messages: DataFrame) -> DataFrame:
    """Deduplicate messages, keeping the copy with the earliest `batch_ms`.

    Messages with the same key and nearby offsets share a partition, so they can be partially
    aggregated before the next shuffle.
    """
    window_spec = Window.partitionBy(*MESSAGE_COLUMNS, "block").orderBy("batch_ms")
    return (
        messages.withColumn("block", floor_to("message_offset", OFFSETS_PER_BLOCK))
        .repartition("tracking_key", "topic_partition", "block")
        .withColumn("place", F.row_number().over(window_spec))
        .filter(F.col("place") == 1)
        .drop("block", "place")
    )
