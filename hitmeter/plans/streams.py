"""Streaming jobs that run over an archive of the topic.

Each job replays the archive in arrival order, advances the clock as far as its result requires,
and returns the stored output. Rerunning with the same `output` resumes from the checkpoint. The
underlying functions in `hitmeter.streaming` also accept live streams.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitmeter.operators.token_bucket import TOTAL_COLUMNS, TokenBucket
from hitmeter.settings import (
    DEFAULT_SLIDE_MS,
    DEFAULT_SETTINGS,
    MeterSettings,
    StreamSettings,
)
from hitmeter.sources.stores import TableStore
from hitmeter.sources.tables import (
    API_ACCOUNTS,
    COUNTER_STORE,
    COUNTER_WRITES,
    LIMIT_CHECKS,
    RATE_LIMITS,
    REQUEST_MESSAGES,
)
from hitmeter.streaming import deduplication, limiting, meter, monitoring, views
from hitmeter.streaming.generations import Handover
from hitmeter.streaming.replay import Replay, resolve_job_locations, play
from hitmeter.streaming.running import read_output, run_with_restarts

# 2025-03-12 00:00 UTC
MIDNIGHT_MS = 1_741_737_600_000


def meter_requests_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    checkpoint: str | None = None,
    settings: MeterSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Run the full metering pipeline, emitting an expiring counter document per key and tick.

    Changes go to `<output>/changes` and invalid messages to `<output>/quarantine`.
    """
    output, stream_settings = resolve_job_locations(spark, output, checkpoint)
    replay = meter.replay_for_meter(
        REQUEST_MESSAGES.read(spark, data_dir), stream_settings, settings
    )
    start = partial(
        meter.start_meter, replay.stream(), output, stream_settings, settings
    )
    run_with_restarts(partial(play, start, replay))
    return meter.read_change_log(spark, output)


def stream_usage(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: MeterSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Stream the count per key and tick, including trailing zeros, to `<output>/usage`."""
    output, stream_settings = resolve_job_locations(spark, output)
    replay = meter.replay_for_meter(
        _load_metering_columns(spark, data_dir), stream_settings, settings
    )
    play(
        partial(
            meter.start_usage_table, replay.stream(), output, stream_settings, settings
        ),
        replay,
    )
    return meter.read_usage_table(spark, output).drop("window_ms")


def write_counters(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: MeterSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Run the meter against an existing store and return its documents when the input ends."""
    output, stream_settings = resolve_job_locations(spark, output)
    store = TableStore(spark, f"{output}/store")
    store.load(COUNTER_STORE.read(spark, data_dir))
    meter.replay_into_store(
        _load_metering_columns(spark, data_dir), store, stream_settings, settings
    )
    return store.documents()


def resume_usage(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    stop_ms: int = MIDNIGHT_MS + 3_000,
    settings: MeterSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Stop the meter at `stop_ms` and resume it without losing or duplicating counts."""
    output, stream_settings = resolve_job_locations(spark, output)
    messages = _load_metering_columns(spark, data_dir)
    replay = Replay(spark, stream_settings)
    start = partial(
        meter.start_usage_table, replay.stream(), output, stream_settings, settings
    )

    replay.queue(messages.filter(F.col("arrival_ms") < stop_ms))
    play(start, replay)

    replay.queue(messages.filter(F.col("arrival_ms") >= stop_ms))
    replay.tick_through(
        replay.last_tick_ms(settings.slide_ms)
        + meter.drain_ms(stream_settings, settings)
    )
    play(start, replay)

    # A further restart is a no-op: there is no new input, so nothing is written.
    play(start, replay)
    return meter.read_usage_table(spark, output).drop("window_ms")


def resume_with_new_window(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    change_ms: int = MIDNIGHT_MS,
    new_window_ms: int = 30_000,
    settings: MeterSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Restart the meter with a new window duration, with correct counts from the next tick onward."""
    output, stream_settings = resolve_job_locations(spark, output)
    new_settings = MeterSettings(new_window_ms, settings.slide_ms, settings.site)
    messages = _load_metering_columns(spark, data_dir)
    replay = Replay(spark, stream_settings)
    start = partial(meter.start_usage_table, replay.stream(), output, stream_settings)

    # Ticks are released in groups, so the first run must continue past `change_ms` to write its last tick.
    release_ms = change_ms + stream_settings.ticks_per_release * settings.slide_ms
    replay.queue(messages.filter(F.col("arrival_ms") < release_ms))
    replay.tick_through(release_ms)
    play(partial(start, settings, Handover(until_ms=change_ms)), replay)

    replay.queue(messages.filter(F.col("arrival_ms") >= release_ms))
    replay.tick_through(
        replay.last_tick_ms(new_settings.slide_ms)
        + meter.drain_ms(stream_settings, new_settings)
    )
    play(partial(start, new_settings, Handover(after_ms=change_ms)), replay)
    return meter.read_usage_table(spark, output)


def merge_sources(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: MeterSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Merge one stream per receiver into a single stream of hits per key and batch."""
    output, stream_settings = resolve_job_locations(spark, output)
    messages = _load_metering_columns(spark, data_dir, "receiver")
    replay = Replay.of(messages, stream_settings, settings.slide_ms, lane="receiver")
    receiver_streams = [replay.stream(receiver) for receiver in replay.lanes]
    path = f"{output}/batches"
    play(
        partial(
            meter.start_merged_batches,
            receiver_streams,
            path,
            stream_settings,
            settings,
        ),
        replay,
    )
    return read_output(spark, path, meter.MERGED_SCHEMA)


def stream_batch_health(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: MeterSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Report received, rejected and accepted message counts per batch, with cumulative hits."""
    output, stream_settings = resolve_job_locations(spark, output)
    messages = REQUEST_MESSAGES.read(spark, data_dir)
    replay = Replay.of(messages, stream_settings, settings.slide_ms)
    metrics = monitoring.get_health_table(spark, f"{output}/health")
    play(
        partial(
            monitoring.start_batch_health,
            replay.stream(),
            metrics,
            stream_settings,
            settings,
        ),
        replay,
    )
    return metrics.read()


def stream_limit_alerts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: MeterSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Raise an alert when a key's count exceeds its limit, and clear it once back within the limit."""
    output, stream_settings = resolve_job_locations(spark, output)
    replay = meter.replay_for_meter(
        _load_metering_columns(spark, data_dir), stream_settings, settings
    )
    accounts = API_ACCOUNTS.read(spark, data_dir)
    limits = RATE_LIMITS.read(spark, data_dir)
    path = f"{output}/alerts"
    inputs = (replay.stream(), accounts, limits)
    play(
        partial(
            monitoring.start_limit_alerts, *inputs, path, stream_settings, settings
        ),
        replay,
    )
    return read_output(spark, path, monitoring.ALERT_SCHEMA)


def stream_usage_sessions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: MeterSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Sessionize each key's traffic, closing a session after more than one window of inactivity."""
    output, stream_settings = resolve_job_locations(spark, output)
    messages = _load_metering_columns(spark, data_dir)
    replay = Replay.of(
        messages, stream_settings, settings.slide_ms, run_on_ms=settings.window_ms
    )
    path = f"{output}/sessions"
    play(
        partial(
            monitoring.start_usage_sessions,
            replay.stream(),
            path,
            stream_settings,
            settings,
        ),
        replay,
    )
    return read_output(spark, path, monitoring.SESSION_SCHEMA)


def stream_unreported_checks(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    patience_ms: int = 10_000,
) -> DataFrame:
    """Find limiter calls with no matching usage message on the topic within `patience_ms`."""
    output, stream_settings = resolve_job_locations(spark, output)
    call_replay = Replay(spark, stream_settings, LIMIT_CHECKS, instant="check_ms")
    call_replay.queue(LIMIT_CHECKS.read(spark, data_dir))
    message_replay = Replay(spark, stream_settings)
    message_replay.queue(
        REQUEST_MESSAGES.read(spark, data_dir).select("tracking_key", "arrival_ms")
    )
    end_ms = max(call_replay.latest_ms, message_replay.latest_ms) + 2 * patience_ms
    call_replay.tick_through(end_ms)
    message_replay.tick_through(end_ms)

    path = f"{output}/unreported"
    inputs = (call_replay.stream(), message_replay.stream())
    start = partial(
        monitoring.start_unreported_calls, *inputs, path, stream_settings, patience_ms
    )
    play(start, call_replay, message_replay)
    return read_output(spark, path, monitoring.UNREPORTED_SCHEMA)


def stream_dedup_usage(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: MeterSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Deduplicate receiver redeliveries so each published message is metered exactly once."""
    output, stream_settings = resolve_job_locations(spark, output)
    messages = REQUEST_MESSAGES.read(spark, data_dir)
    replay = Replay.of(
        messages, stream_settings, settings.slide_ms, run_on_ms=settings.window_ms
    )
    path = f"{output}/counts"
    start = partial(
        deduplication.start_deduplicated_usage,
        replay.stream(),
        path,
        stream_settings,
        settings,
    )
    play(start, replay)
    return read_output(spark, path, deduplication.COUNTS_SCHEMA)


def stream_token_bucket(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    capacity: int = 100,
    ms_per_token: int = 100,
) -> DataFrame:
    """Rate-limit each key with a token bucket instead of a window, and total the denied usage."""
    output, stream_settings = resolve_job_locations(spark, output)
    messages = REQUEST_MESSAGES.read(spark, data_dir)
    replay = Replay.of(messages, stream_settings, DEFAULT_SLIDE_MS)
    path = f"{output}/buckets"
    bucket = TokenBucket(capacity, ms_per_token)
    play(
        partial(
            limiting.start_token_bucket, replay.stream(), path, stream_settings, bucket
        ),
        replay,
    )
    return limiting.read_buckets(spark, path).select("tracking_key", *TOTAL_COLUMNS)


def stream_event_time_usage(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate per-minute usage by event time, updating it as late messages arrive."""
    output, stream_settings = resolve_job_locations(spark, output)
    replay = Replay(spark, stream_settings)
    replay.queue(REQUEST_MESSAGES.read(spark, data_dir))
    minute_usage = views.MinuteUsage(spark, output)
    play(partial(minute_usage.start, replay.stream(), stream_settings), replay)
    return minute_usage.read()


def stream_cross_site_view(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a view of each key's usage across all sites from the store's change feed."""
    output, stream_settings = resolve_job_locations(spark, output)
    replay = Replay(spark, stream_settings, COUNTER_WRITES, instant="received_ms")
    replay.queue(COUNTER_WRITES.read(spark, data_dir))
    view = views.CrossSiteView(spark, f"{output}/view")
    play(partial(view.start, replay.stream(), stream_settings), replay)
    return view.read()


def _load_metering_columns(spark: SparkSession, data_dir: str, *more: str) -> DataFrame:
    """Read all messages, pruned to the metering columns plus `more`, since a replay copies its input."""
    messages = REQUEST_MESSAGES.read(spark, data_dir)
    return messages.select("tracking_key", "payload", "arrival_ms", *more)
