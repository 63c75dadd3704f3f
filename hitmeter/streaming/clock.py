"""The watermark clock that finalizes ticks, driven by message arrival times and heartbeats.

A watermark only advances with input, so an idle topic would leave stale counts in place.
A *heartbeat* is a row that contains only a timestamp. In wall-clock mode one is emitted per
micro-batch, and a replay ends with one.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.listener import StreamingQueryProgress

from hitmeter.functions.ticks import SECOND_MS, format_interval
from hitmeter.operators.admission import classify_messages
from hitmeter.settings import MeterSettings, StreamSettings

CLOCK_COLUMN = "clock"
HEARTBEATS_PER_BATCH = 1


def now_ms() -> Column:
    """Return the current micro-batch timestamp in epoch milliseconds."""
    # Spark would inline a plain timestamp literal in its generated code and recompile the whole
    # stage for every micro-batch. Passing it to a higher-order function keeps it out of codegen.
    return F.transform(F.array(F.current_timestamp()), lambda now: F.unix_millis(now))[
        0
    ]


def with_arrival_time(messages: DataFrame) -> DataFrame:
    """Set `arrival_ms` to the timestamp of the micro-batch that processes each message."""
    return messages.withColumn("arrival_ms", now_ms())


def with_arrival_time_and_heartbeats(messages: DataFrame) -> DataFrame:
    """Timestamp messages on arrival and add a heartbeat to every micro-batch."""
    reader = messages.sparkSession.readStream.format("rate-micro-batch")
    heartbeats = (
        reader.options(rowsPerBatch=HEARTBEATS_PER_BATCH, numPartitions=1)
        .load()
        .select()
    )
    return with_arrival_time(messages.unionByName(heartbeats, allowMissingColumns=True))


def live_trigger_ms(settings: MeterSettings) -> int:
    """Return the trigger interval for live traffic.

    A tick is emitted one micro-batch after the clock passes it, so running several micro-batches
    per slide keeps the counters fresh.
    """
    return settings.slide_ms // 4


def idle_for(timeout_ms: int) -> Callable[[StreamingQueryProgress], bool]:
    """Build a `wait_for` predicate that detects `timeout_ms` of wall-clock time without messages."""
    idle_since_ms = None

    def is_idle(progress: StreamingQueryProgress) -> bool:
        nonlocal idle_since_ms
        if "watermark" not in progress.eventTime:
            return False
        watermark = dt.datetime.fromisoformat(progress.eventTime["watermark"])
        watermark_ms = watermark.timestamp() * SECOND_MS
        if progress.numInputRows > HEARTBEATS_PER_BATCH or not watermark_ms:
            idle_since_ms = None
            return False
        idle_since_ms = idle_since_ms or watermark_ms
        return watermark_ms >= idle_since_ms + timeout_ms

    return is_idle


def drop_heartbeats(messages: DataFrame) -> DataFrame:
    """Filter out heartbeats, which are the only rows without a topic offset."""
    return messages.filter(F.col("message_offset").isNotNull())


def with_watermarked_clock(
    rows: DataFrame,
    stream_settings: StreamSettings,
    time_col: str = "arrival_ms",
    ahead_ms: int = 0,
) -> DataFrame:
    """Add a watermarked `CLOCK_COLUMN` from `time_col`, which is at most `ahead_ms` past arrival."""
    with_clock = rows.withColumn(
        CLOCK_COLUMN,
        F.timestamp_millis(F.col(time_col) + stream_settings.clock_shift_ms),
    )
    return with_clock.withWatermark(
        CLOCK_COLUMN, format_interval(ahead_ms + stream_settings.lateness_ms)
    )


def mask_rejected_messages(messages: DataFrame, settings: MeterSettings) -> DataFrame:
    """Set the key, batch and hits of rejected messages to null, keeping all rows.

    A filter would be pushed below the watermark, so rejected rows would no longer advance it.
    Once masked, they are aggregated into one row per window before the shuffle.
    """
    is_accepted = ~F.col("stale")
    return classify_messages(messages, settings).withColumns(
        {
            name: F.when(is_accepted, F.col(name))
            for name in ("tracking_key", "batch_ms", "hits")
        }
    )


def tumbling_window(stream_settings: StreamSettings, duration_ms: int) -> Column:
    """Return a tumbling `window` on `CLOCK_COLUMN`, aligned to multiples of `duration_ms`."""
    offset = format_interval(stream_settings.clock_shift_ms % duration_ms)
    return F.window(CLOCK_COLUMN, format_interval(duration_ms), startTime=offset)


def window_start(stream_settings: StreamSettings) -> Column:
    """Return the start of a row's `window` in epoch milliseconds, without the clock shift."""
    return F.unix_millis("window.start") - stream_settings.clock_shift_ms


def window_end(stream_settings: StreamSettings) -> Column:
    """Return the end of a row's `window` in epoch milliseconds, without the clock shift."""
    return F.unix_millis("window.end") - stream_settings.clock_shift_ms
