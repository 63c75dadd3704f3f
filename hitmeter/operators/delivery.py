"""Delivery audits between producer and meter: late, missing and duplicate messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitmeter.functions.ticks import HOUR_MS, MINUTE_MS, floor_to, next_tick
from hitmeter.operators.admission import (
    get_accepted_requests,
    classify_messages,
    get_valid_requests,
)
from hitmeter.operators.ordered import (
    explode_ticks,
    compute_exact_percentiles,
    with_lead,
)
from hitmeter.operators.windows import KEY_COLUMNS, compute_count_intervals
from hitmeter.scratch import materialize
from hitmeter.settings import DEFAULT_SETTINGS, MeterSettings

OFFSETS_PER_BLOCK = 1 << 16


def lateness_profile(
    messages: DataFrame, settings: MeterSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Summarize the arrival lag of valid messages per receiver and minute, with exact percentiles."""
    keys = ["receiver", "minute_ms"]
    by_minute = messages.withColumn("minute_ms", floor_to("arrival_ms", MINUTE_MS))
    lags = _build_lag_histogram(by_minute, keys, settings)
    future_dated = F.when(F.col("lag_ms") < 0, F.col("messages")).otherwise(0)
    totals = lags.groupBy(*keys).agg(
        F.sum("messages").alias("messages"),
        F.sum("stale_messages").alias("stale"),
        F.sum(future_dated).alias("future_dated"),
        F.max("lag_ms").alias("max_lag_ms"),
    )
    return totals.join(
        compute_exact_percentiles(lags, keys, "lag_ms", "messages", [50, 99]), keys
    ).select(
        *keys,
        "messages",
        "stale",
        "future_dated",
        F.col("p50").alias("p50_lag_ms"),
        F.col("p99").alias("p99_lag_ms"),
        "max_lag_ms",
    )


def stale_loss(
    messages: DataFrame, settings: MeterSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report usage lost to stale messages per key. A high median lag suggests a slow clock."""
    keys = list(KEY_COLUMNS)
    lags = _build_lag_histogram(messages, keys, settings)
    losses = (
        lags.groupBy(*keys)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("messages", "stale_messages", "stale_hits")
            )
        )
        .filter(F.col("stale_messages") > 0)
        .withColumn("stale_share", F.col("stale_messages") / F.col("messages"))
    )
    medians = compute_exact_percentiles(lags, keys, "lag_ms", "messages", [50])
    return losses.join(medians.select(*keys, F.col("p50").alias("median_lag_ms")), keys)


def metering_drift(
    messages: DataFrame, settings: MeterSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the ticks at which a key's metered count differs from its event-time window count."""

    def build_entry(
        batch_ms: Column, metered_hits: Column, event_hits: Column
    ) -> Column:
        return F.struct(
            batch_ms.alias("batch_ms"),
            metered_hits.alias("metered"),
            event_hits.alias("own"),
        )

    hits = F.col("hits")
    zero = F.lit(0).cast("bigint")
    arrival_entry = build_entry(
        F.col("batch_ms"), F.when(F.col("stale"), zero).otherwise(hits), zero
    )
    event_entry = build_entry(next_tick("event_ms", settings.slide_ms), zero, hits)
    entries = get_valid_requests(messages, settings).select(
        *KEY_COLUMNS, F.inline(F.array(arrival_entry, event_entry))
    )
    drift_intervals = (
        compute_count_intervals(
            entries, settings, counts={"metered_count": "metered", "event_count": "own"}
        )
        .withColumn("drift", F.col("metered_count") - F.col("event_count"))
        .filter(F.col("drift") != 0)
    )
    return explode_ticks(drift_intervals, settings.slide_ms).select(
        *KEY_COLUMNS, "tick_ms", "metered_count", "event_count", "drift"
    )


def overcount(
    messages: DataFrame, settings: MeterSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report the keys that were charged for duplicate messages, with their extra hits.

    Accepted messages with the same key and payload are duplicates of one request. A duplicate
    at a new offset is a producer retry, and one at the same offset is a redelivery.
    """
    requests = (
        get_accepted_requests(messages, settings)
        .groupBy(*KEY_COLUMNS, "payload", "hits")
        .agg(
            F.count("*").alias("copies"),
            F.count_distinct("topic_partition", "message_offset").alias("offsets"),
        )
    )
    copies = F.col("copies")
    offsets = F.col("offsets")
    return (
        requests.groupBy(*KEY_COLUMNS)
        .agg(
            F.sum(copies).alias("messages"),
            F.count("*").alias("requests"),
            F.sum(offsets - 1).alias("retries"),
            F.sum(copies - offsets).alias("redeliveries"),
            F.sum((copies - 1) * F.col("hits")).alias("extra_hits"),
        )
        .filter(F.col("messages") > F.col("requests"))
    )


def offset_gaps(messages: DataFrame) -> DataFrame:
    """Find offset ranges that no receiver delivered, with the adjacent offsets' arrival times."""
    offsets = messages.groupBy("topic_partition", "message_offset").agg(
        F.min("arrival_ms").alias("arrival_ms")
    )
    offset = F.col("message_offset")
    next_offset = F.col("next_message_offset")
    return (
        with_lead(
            offsets,
            ["topic_partition"],
            "message_offset",
            OFFSETS_PER_BLOCK,
            ["arrival_ms"],
        )
        .filter(next_offset - 1 > offset)
        .select(
            "topic_partition",
            (offset + 1).alias("first_missing"),
            (next_offset - 1).alias("last_missing"),
            (next_offset - 1 - offset).alias("missing_messages"),
            F.col("arrival_ms").alias("before_arrival_ms"),
            F.col("next_arrival_ms").alias("after_arrival_ms"),
        )
    )


def receiver_stalls(
    messages: DataFrame, settings: MeterSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find receiver stalls longer than the window, with each backlog's size and stale counts.

    The backlog is what the receiver delivered within one window of resuming.
    """
    window_ms = settings.window_ms
    # A stall cannot fit in a window-sized slot, so each slot's first and last arrivals suffice.
    arrivals = materialize(
        classify_messages(messages, settings)
        .groupBy("receiver", "arrival_ms")
        .agg(*_staleness_aggregates())
        .withColumn("slot_ms", floor_to("arrival_ms", window_ms))
    )
    slots = arrivals.groupBy("receiver", "slot_ms").agg(
        F.min("arrival_ms").alias("resumed_ms"),
        F.max("arrival_ms").alias("silent_from_ms"),
    )
    backlog_slots = F.array("next_slot_ms", F.col("next_slot_ms") + window_ms)
    stall_keys = ("receiver", "silent_from_ms", "resumed_ms")
    stalls = (
        with_lead(slots, ["receiver"], "slot_ms", HOUR_MS, ["resumed_ms"])
        .withColumn("resumed_ms", F.col("next_resumed_ms"))
        .filter(F.col("resumed_ms") - F.col("silent_from_ms") > window_ms)
        .select(*stall_keys, F.explode(backlog_slots).alias("slot_ms"))
    )
    return (
        arrivals.join(stalls, ["receiver", "slot_ms"])
        .filter(F.col("arrival_ms") < F.col("resumed_ms") + window_ms)
        .groupBy(*stall_keys)
        .agg(
            F.sum("messages").alias("backlog"),
            F.sum("stale_messages").alias("stale_messages"),
            F.sum("stale_hits").alias("stale_hits"),
        )
    )


def _build_lag_histogram(
    messages: DataFrame, keys: list[str], settings: MeterSettings
) -> DataFrame:
    """Count valid messages by `keys` and `lag_ms`, and materialize the result for reuse."""
    lag_ms = (F.col("arrival_ms") - F.col("event_ms")).alias("lag_ms")
    requests = get_valid_requests(messages, settings)
    return materialize(requests.groupBy(*keys, lag_ms).agg(*_staleness_aggregates()))


def _staleness_aggregates() -> list[Column]:
    return [
        F.count("*").alias("messages"),
        F.count_if("stale").alias("stale_messages"),
        F.sum(F.when(F.col("stale"), F.col("hits")).otherwise(0)).alias("stale_hits"),
    ]
