"""Parse, validate and filter wire messages into the requests that the meter counts.

These transformations are stateless and row-wise, so they work in both batch and streaming jobs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitmeter.functions import wire
from hitmeter.functions.ticks import next_tick
from hitmeter.settings import DEFAULT_SETTINGS, Windowing


def parse_requests(messages: DataFrame, strict: bool = False) -> DataFrame:
    """Add `event_ms`, `hits` and `error` to messages with a `tracking_key` and a `payload`.

    An invalid message gets null `event_ms` and `hits`, and the first matching `error`: `null_key`,
    `null_payload`, `missing_field`, `bad_time` or `bad_hits`. With `strict` it fails the job.
    """
    payload = F.col("payload")
    # Spark inlines projected expressions into every downstream filter, but not generator output.
    # Using a generator therefore parses each payload only once.
    fields = F.inline(F.array(wire.parse_payload(payload)))
    has_key = F.isnotnull("tracking_key")
    is_valid = has_key & F.isnotnull("event_ms") & F.isnotnull("hits")
    parsed_df = messages.select("*", fields).withColumns(
        {
            "event_ms": F.when(is_valid, F.col("event_ms")),
            "hits": F.when(is_valid, F.col("hits")),
            "error": F.when(~has_key, "null_key").when(
                ~is_valid, wire.classify_payload_error(payload)
            ),
        }
    )
    if not strict:
        return parsed_df
    error_message = F.format_string(
        "%s: key %s, payload %s", "error", "tracking_key", payload
    )
    return parsed_df.filter(F.assert_true(is_valid, error_message).isNull())


def assign_batches(
    messages: DataFrame, settings: Windowing = DEFAULT_SETTINGS
) -> DataFrame:
    """Add `batch_ms`, the first tick after `arrival_ms`."""
    return messages.withColumn("batch_ms", next_tick("arrival_ms", settings.slide_ms))


def is_stale(settings: Windowing = DEFAULT_SETTINGS) -> Column:
    """Check whether a request was at least one window old at batch close; null if invalid."""
    return F.col("event_ms") <= F.col("batch_ms") - settings.window_ms


def drop_stale(
    requests: DataFrame, settings: Windowing = DEFAULT_SETTINGS
) -> DataFrame:
    """Filter out stale and invalid requests. Future-dated requests are kept."""
    return requests.filter(~is_stale(settings))


def project_hits(requests: DataFrame) -> DataFrame:
    """Drop event time: once accepted, a request counts for a full window from its arrival."""
    return requests.select("tracking_key", "arrival_ms", "batch_ms", "hits")


def classify_messages(
    messages: DataFrame, settings: Windowing = DEFAULT_SETTINGS
) -> DataFrame:
    """Parse every message, assign its batch and add a `stale` flag."""
    batched_df = assign_batches(parse_requests(messages), settings)
    return batched_df.withColumn("stale", is_stale(settings))


def get_valid_requests(
    messages: DataFrame, settings: Windowing = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the messages that parse successfully, including stale ones."""
    return (
        classify_messages(messages, settings)
        .filter(F.col("error").isNull())
        .drop("error")
    )


def get_accepted_requests(
    messages: DataFrame, settings: Windowing = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the valid, non-stale requests that the meter counts. Duplicates are kept."""
    return drop_stale(
        assign_batches(parse_requests(messages), settings), settings
    ).drop("error")


def get_rejected_messages(messages: DataFrame) -> DataFrame:
    """Return the messages that fail to parse, with their original columns and an `error`."""
    return (
        parse_requests(messages)
        .filter(F.col("error").isNotNull())
        .drop("event_ms", "hits")
    )
