"""Traffic monitoring streams: batch health, limit alerts, usage sessions and unreported calls."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hitmeter.functions.ticks import HOUR_MS, next_tick
from hitmeter.operators.admission import classify_messages
from hitmeter.operators.limits import detect_limit_crossings
from hitmeter.operators.messages import explode_tracking_keys
from hitmeter.operators.ordered import with_running_total
from hitmeter.settings import (
    DEFAULT_WINDOW_MS,
    DEFAULT_SETTINGS,
    MeterSettings,
    StreamSettings,
)
from hitmeter.sources.versioned import VersionedTable
from hitmeter.streaming.clock import (
    CLOCK_COLUMN,
    mask_rejected_messages,
    with_watermarked_clock,
    tumbling_window,
    window_end,
    window_start,
)
from hitmeter.streaming.lateness import (
    MonitoredInput,
    start_append_with_late_capture,
    start_with_late_capture,
    start_with_side_output,
)
from hitmeter.streaming.meter import closing_ticks
from hitmeter.streaming.running import handle_if_any, write_batch_output

HEALTH_SCHEMA = (
    "batch_ms BIGINT, received BIGINT, invalid BIGINT, stale BIGINT, accepted BIGINT, "
    "hits BIGINT, total_hits BIGINT"
)
ALERT_SCHEMA = "tracking_key STRING, tick_ms BIGINT, alert STRING, hit_count BIGINT, window_hits BIGINT"
SESSION_SCHEMA = (
    "tracking_key STRING, first_arrival_ms BIGINT, last_arrival_ms BIGINT, messages BIGINT, "
    "hits BIGINT"
)
UNREPORTED_SCHEMA = "check_id BIGINT, tracking_key STRING, check_ms BIGINT"


def get_health_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the metrics table written by `start_batch_health`, one row per non-empty batch."""
    return VersionedTable(spark, path, HEALTH_SCHEMA, ["batch_ms"])


def start_batch_health(
    messages: DataFrame,
    metrics: VersionedTable,
    stream: StreamSettings,
    settings: MeterSettings = DEFAULT_SETTINGS,
) -> list[StreamingQuery]:
    """Start recording each batch's received and accepted counts, and the running `total_hits`.

    Messages that arrive after their batch has closed go to the late-message side output.
    """
    is_message = F.col("message_offset").isNotNull()
    batch_metrics = (
        classify_messages(with_watermarked_clock(messages, stream), settings)
        .groupBy(tumbling_window(stream, settings.slide_ms))
        .agg(
            F.count_if(is_message).alias("received"),
            F.count_if(is_message & F.col("error").isNotNull()).alias("invalid"),
            F.count_if("stale").alias("stale"),
            F.count_if(~F.col("stale")).alias("accepted"),
            F.sum(F.when(~F.col("stale"), F.col("hits")).otherwise(0)).alias("hits"),
        )
        .filter(F.col("received") > 0)
        .withColumn("batch_ms", window_end(stream))
        # Drop the partitioning column, which would cause a cache miss when a batch is self-joined.
        .drop("window")
    )

    def upsert_metrics(batch: DataFrame, batch_id: int, new_hits: int) -> None:
        if metrics.has_step(batch_id):
            return
        previous_hits = metrics.note() or 0
        batch_totals = with_running_total(
            batch, "batch_ms", HOUR_MS, "hits", "total_hits"
        )
        cumulative_totals = batch_totals.withColumn(
            "total_hits", F.col("total_hits") + previous_hits
        )
        metrics.upsert(cumulative_totals, batch_id, note=previous_hits + new_hits)

    handler = partial(handle_if_any, handle=upsert_metrics, figures=[F.sum("hits")])
    return [
        start_with_side_output(
            batch_metrics, messages, handler, stream, "health", settings.slide_ms
        )
    ]


def start_limit_alerts(
    messages: DataFrame,
    accounts: DataFrame,
    limits: DataFrame,
    path: str,
    stream: StreamSettings,
    settings: MeterSettings = DEFAULT_SETTINGS,
) -> list[StreamingQuery]:
    """Start writing alerts: `raised` when a key exceeds its limit, `cleared` when it recovers.

    An idle key's alert is cleared when its window empties. Messages that arrive after their
    first tick has been evaluated go to the late-message side output.
    """

    # Join in the batch handler, where the size of the counts is known. Inside the stream, Spark
    # would estimate it from the input size and wrongly broadcast them in a low-volume micro-batch.
    def write_alerts(counts: DataFrame, batch_id: int) -> None:
        write_batch_output(
            detect_limit_crossings(counts, accounts, limits), path, batch_id
        )

    counts = closing_ticks(messages, stream, settings, tail_ms=settings.slide_ms)
    changed_counts = counts.filter(F.col("hit_count") != F.col("previous_hit_count"))
    handler = partial(handle_if_any, handle=write_alerts)
    release_ms = stream.ticks_per_release * settings.slide_ms
    return [
        start_with_side_output(
            changed_counts, messages, handler, stream, "alerts", release_ms
        )
    ]


def start_usage_sessions(
    messages: DataFrame,
    path: str,
    stream: StreamSettings,
    settings: MeterSettings = DEFAULT_SETTINGS,
) -> list[StreamingQuery]:
    """Start writing per-key sessions of accepted messages, split by gaps longer than one window.

    A message that arrives after its session gap has elapsed goes to the late-message side output.
    It may also be counted in a session if others in its micro-batch link it to an open one.
    """
    # The extra half millisecond keeps a session open for a message exactly one window later.
    gap = f"{settings.window_ms * 1_000 + 500} microseconds"
    sessions = (
        with_watermarked_clock(mask_rejected_messages(messages, settings), stream)
        .groupBy("tracking_key", F.session_window(CLOCK_COLUMN, gap))
        .agg(
            F.min("arrival_ms").alias("first_arrival_ms"),
            F.max("arrival_ms").alias("last_arrival_ms"),
            F.count("hits").alias("messages"),
            F.sum("hits").alias("hits"),
        )
        .filter(F.col("messages") > 0)
        .drop("session_window")
    )
    monitored = MonitoredInput.messages(
        messages, F.col("arrival_ms") + settings.window_ms + 1
    )
    return [
        start_append_with_late_capture(sessions, monitored, path, stream, "sessions")
    ]


def start_unreported_calls(
    calls: DataFrame,
    messages: DataFrame,
    path: str,
    stream: StreamSettings,
    patience_ms: int = DEFAULT_WINDOW_MS,
) -> list[StreamingQuery]:
    """Start writing the calls whose key has no message within `patience_ms` after the call.

    A time-range join would pair every call for a hot key with every message for that key.
    Instead, time is divided into slots of `patience_ms`. Two arrival times are then enough to
    resolve all of a key's calls in a slot: the last in that slot and the first in the next.

    Calls that arrive after their slot is finalized go to the late-call side output. Messages
    that could have matched a call in a finalized slot go to the late-message side output.
    """
    arrival_ms = F.col("arrival_ms")
    check_ms = F.col("check_ms")
    # A slot is finalized when the next one ends, so shift its rows forward by one slot.
    call_events = explode_tracking_keys(calls).select(
        "tracking_key",
        "check_id",
        "check_ms",
        (check_ms + patience_ms).alias("settles_ms"),
    )
    is_own_slot = F.col("ahead_ms") > 0
    message_events = messages.withColumn(
        "ahead_ms", F.explode(F.lit([0, patience_ms]))
    ).select(
        "tracking_key",
        F.when(is_own_slot, arrival_ms).alias("in_slot_ms"),
        F.when(~is_own_slot, arrival_ms).alias("after_ms"),
        (arrival_ms + F.col("ahead_ms")).alias("settles_ms"),
    )
    call_events, message_events = (
        with_watermarked_clock(df, stream, "settles_ms", patience_ms)
        for df in (call_events, message_events)
    )
    finalized_slots = (
        call_events.unionByName(message_events, allowMissingColumns=True)
        .groupBy(
            "tracking_key", tumbling_window(stream, patience_ms), "check_id", "check_ms"
        )
        .agg(
            F.max("in_slot_ms").alias("last_in_slot_ms"),
            F.min("after_ms").alias("first_after_ms"),
        )
        .withColumn("slot_ms", window_start(stream))
        .drop("window")
    )

    def write_unreported_calls(slots: DataFrame, batch_id: int) -> None:
        join_keys = ["tracking_key", "slot_ms"]
        keyed_slots = slots.filter(F.col("tracking_key").isNotNull())
        pending_calls = keyed_slots.filter(check_ms.isNotNull())
        arrivals = keyed_slots.filter(check_ms.isNull()).drop("check_id", "check_ms")
        is_reported = (F.col("last_in_slot_ms") >= check_ms) | (
            F.col("first_after_ms") <= check_ms + patience_ms
        )
        unreported = (
            pending_calls.select(*join_keys, "check_id", "check_ms")
            .join(arrivals, join_keys, "left")
            .filter(~is_reported.eqNullSafe(True))
            .select("check_id", "tracking_key", "check_ms")
        )
        write_batch_output(unreported, path, batch_id)

    inputs = [
        MonitoredInput.calls(calls, next_tick(check_ms + patience_ms, patience_ms)),
        MonitoredInput.messages(messages, next_tick(arrival_ms, patience_ms)),
    ]
    handler = partial(handle_if_any, handle=write_unreported_calls)
    return [
        start_with_late_capture(finalized_slots, inputs, handler, stream, "unreported")
    ]
