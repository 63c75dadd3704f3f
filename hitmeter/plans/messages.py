"""Jobs that publish, ingest and parse usage messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitmeter.files import write_and_read
from hitmeter.operators import admission, messages
from hitmeter.operators.request_log import (
    filter_complete_requests,
    filter_incomplete_requests,
)
from hitmeter.scratch import new_output_path
from hitmeter.settings import DEFAULT_TOPIC, StreamSettings
from hitmeter.sources import topics
from hitmeter.sources.tables import (
    BROKER_RECORDS,
    LIMIT_CHECKS,
    REQUEST_LOG,
    REQUEST_MESSAGES,
)
from hitmeter.streaming.running import append_to_table, read_output, wait_for


def encode_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each complete row of the request log as a wire-format message."""
    encoded = messages.encode_requests(
        filter_complete_requests(REQUEST_LOG.read(spark, data_dir))
    )
    return encoded.select("request_id", "site", "tracking_key", "payload")


def publish_requests(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    partitions: int = topics.DEFAULT_PARTITIONS,
) -> DataFrame:
    """Publish the logged requests to each site's topic, partitioned by key.

    Messages go to `<output>/topics` and incomplete rows to `<output>/quarantine`.
    """
    output = output or new_output_path(spark, "published")
    filter_incomplete_requests(REQUEST_LOG.read(spark, data_dir)).write.parquet(
        f"{output}/quarantine"
    )
    encoded = encode_requests(spark, data_dir)
    published = topics.publish_to_folders(
        encoded, f"{output}/topics", partitions, per_site=True
    )
    return published.drop("topic")


def publish_multi_group_calls(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    partitions: int = topics.DEFAULT_PARTITIONS,
) -> DataFrame:
    """Publish one message per (request group, hits) pair in each limiter call.

    Messages go to `<output>/topic`; calls and pairs that yield no message go to `<output>/quarantine`.
    """
    output = output or new_output_path(spark, "published")
    exploded = messages.explode_asks(LIMIT_CHECKS.read(spark, data_dir))
    exploded.filter(F.col("error").isNotNull()).write.parquet(f"{output}/quarantine")
    published = topics.publish_to_folders(
        messages.encode_asks(exploded), f"{output}/topic", partitions
    )
    return published.drop("topic_partition")


def read_requests(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    topic: str = DEFAULT_TOPIC,
) -> DataFrame:
    """Ingest one topic's broker records into `<output>/messages`, decoded as text.

    Ingestion is incremental: rerunning with the same `output` processes only new files.
    """
    output = output or new_output_path(spark, "landed")
    decoded = topics.decode_records(BROKER_RECORDS.read_stream(spark, data_dir), topic)
    stream_settings = StreamSettings(f"{output}/checkpoint", trigger_ms=None)
    wait_for(
        [append_to_table(decoded, f"{output}/messages", stream_settings, "landing")]
    )
    return read_output(spark, f"{output}/messages", decoded.schema)


def parse_requests(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Parse all messages and tag each invalid one with an error code.

    Writes `<output>/messages` in one pass: valid requests to partition `kind=request`, invalid
    messages and their payloads to `kind=quarantine`. With `strict`, an invalid message fails the job.
    """
    output = output or new_output_path(spark, "parsed")
    is_invalid = F.col("error").isNotNull()
    parsed = admission.parse_requests(
        REQUEST_MESSAGES.read(spark, data_dir), strict
    ).withColumns(
        {
            "payload": F.when(is_invalid, F.col("payload")),
            "kind": F.when(is_invalid, "quarantine").otherwise("request"),
        }
    )
    offset_columns = ("topic_partition", "message_offset")
    return write_and_read(parsed, f"{output}/messages", "kind").select(
        *offset_columns, "tracking_key", "arrival_ms", "event_ms", "hits", "error"
    )


def decode_tracking_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each key into its group and client, exposing encoding variants that split a counter."""
    return messages.build_key_directory(REQUEST_MESSAGES.read(spark, data_dir))
