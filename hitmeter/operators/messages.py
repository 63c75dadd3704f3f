"""Encode messages in the producer's wire format and decode their tracking keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitmeter.functions import wire


def encode_requests(requests: DataFrame) -> DataFrame:
    """Add `tracking_key` and `payload`, encoded from request group, client, event time and hits."""
    return requests.withColumns(
        {
            "tracking_key": wire.tracking_key("request_group", "client"),
            "payload": wire.payload(F.col("event_ms"), F.col("hits")),
        }
    )


def explode_asks(calls: DataFrame) -> DataFrame:
    """Explode `asks` to one row per call and ask, setting `error` on rows that cannot be encoded.

    Duplicate calls are removed, and a call without asks still produces one row.
    """
    ask = F.col("ask")
    error = (
        F.when(F.col("client").isNull(), "null_client")
        .when(F.col("ask_position").isNull(), "no_asks")
        .when(ask.isNull(), "null_ask")
        .when(ask["request_group"].isNull(), "null_group")
        .when(ask["hits"].isNull(), "null_hits")
    )
    call_cols = ("check_id", "client", "check_ms")
    return (
        calls.select(
            *call_cols, F.posexplode_outer("asks").alias("ask_position", "ask")
        )
        .select(
            *call_cols,
            "ask_position",
            "ask.request_group",
            "ask.hits",
            error.alias("error"),
        )
        .distinct()
    )


def encode_asks(asks: DataFrame) -> DataFrame:
    """Encode each valid row from `explode_asks` as a message, using call time as event time."""
    valid_asks = asks.filter(F.col("error").isNull()).withColumnRenamed(
        "check_ms", "event_ms"
    )
    return encode_requests(valid_asks).select(
        "check_id", "ask_position", "tracking_key", "payload"
    )


def explode_tracking_keys(calls: DataFrame) -> DataFrame:
    """Explode each call to one row per distinct `request_group` and add its `tracking_key`.

    The key is null if the group or client is null. Calls are neither dropped nor deduplicated,
    so this also works on streaming DataFrames.
    """
    groups = F.array_distinct(F.col("asks.request_group"))
    return (
        calls.withColumn("request_group", F.explode_outer(groups))
        .withColumn("tracking_key", wire.tracking_key("request_group", "client"))
        .drop("asks")
    )


def with_decoded_key(df: DataFrame) -> DataFrame:
    """Decode `tracking_key` into `request_group` and `client`, and add the key's `status`.

    A `canonical` key matches the producer's encoding of those values. A `variant` decodes to the
    same values but is encoded differently, so it has a separate counter. A `malformed` key cannot
    be decoded.
    """
    key = F.col("tracking_key")
    status = (
        F.when(F.col("client").isNull(), "malformed")
        .when(wire.tracking_key("request_group", "client") == key, "canonical")
        .otherwise("variant")
    )
    return df.select("*", F.inline(F.array(wire.decode_key(key)))).withColumn(
        "status", status
    )


def build_key_directory(messages: DataFrame) -> DataFrame:
    """Count `messages` per non-null key on the topic, then decode each key once."""
    key_counts = (
        messages.filter(F.col("tracking_key").isNotNull())
        .groupBy("tracking_key")
        .agg(F.count("*").alias("messages"))
    )
    return with_decoded_key(key_counts).select(
        "tracking_key", "request_group", "client", "status", "messages"
    )
