"""The request topic, backed by Kafka or by folders of Parquet files.

The Kafka functions require Spark's Kafka connector on the classpath.
"""

from __future__ import annotations

import math
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hitmeter.files import Folder, Segments, write_and_read
from hitmeter.functions import wire
from hitmeter.settings import DEFAULT_TOPIC
from hitmeter.sources.tables import REQUEST_MESSAGES

DEFAULT_PARTITIONS = 8
OFFSETS_PER_SEGMENT = 2**32
MESSAGES_PER_BLOCK = 200_000
LOG_ORDER = ("arrival_ms", "tracking_key", "payload")


class Topic(Protocol):
    """A destination for a producer's messages."""

    def publish(self, messages: DataFrame, batch_number: int) -> None:
        """Publish rows of `tracking_key`, `payload` and `arrival_ms` as batch `batch_number`.

        A row with a null key is a heartbeat.
        """

    def next_number(self) -> int:
        """Return the batch number from which a new producer should resume."""


class KafkaTopic:
    """A Kafka-backed topic. Republishing a batch produces duplicates."""

    def __init__(self, bootstrap_servers: str, name: str = DEFAULT_TOPIC) -> None:
        self._servers = bootstrap_servers
        self._name = name

    def publish(self, messages: DataFrame, batch_number: int) -> None:
        """Publish the messages, dropping heartbeats because the broker has its own clock."""
        rows = to_kafka_rows(messages.dropna(subset="tracking_key"), self._name)
        rows.write.format("kafka").option(
            "kafka.bootstrap.servers", self._servers
        ).save()

    def next_number(self) -> int:
        """Return 0. The value is arbitrary because batch numbers are not sent to the broker."""
        return 0


class FolderTopic:
    """A single-producer topic in a shared folder. Batch writes are atomic and idempotent."""

    def __init__(
        self, spark: SparkSession, path: str, num_partitions: int = DEFAULT_PARTITIONS
    ) -> None:
        self._folder = Folder(spark, path)
        self._folder.create()
        self._spark = spark
        self._path = path
        self._partitions = num_partitions
        self._segments = Segments(spark, path, REQUEST_MESSAGES.schema)

    def publish(self, messages: DataFrame, batch_number: int) -> None:
        """Append the messages, partitioned by key, with increasing offsets in each partition.

        Large batches are assigned offsets in blocks to spread a hot partition or key across tasks.
        """
        partition = wire.partition_for_key("tracking_key", self._partitions)
        partitioned = messages.select(partition.alias("topic_partition"), *LOG_ORDER)
        num_blocks = math.ceil(messages.count() / MESSAGES_PER_BLOCK)
        if num_blocks <= 1:
            self._append(
                partitioned.withColumns({"block": F.lit(0), "before": F.lit(0)}),
                batch_number,
            )
            return
        staging_dir = self._folder.new_child("_blocks")
        try:
            self._append(
                _assign_blocks(partitioned, num_blocks, f"{self._path}/{staging_dir}"),
                batch_number,
            )
        finally:
            self._folder.take_back(staging_dir)

    def _append(self, messages: DataFrame, batch_number: int) -> None:
        block_window = Window.partitionBy("topic_partition", "block").orderBy(
            *LOG_ORDER
        )
        row_number = F.col("before") + F.row_number().over(block_window).cast("bigint")
        offset = row_number + (batch_number * OFFSETS_PER_SEGMENT - 1)
        with_offsets = messages.select(
            F.when(F.isnotnull("tracking_key"), offset).alias("message_offset"),
            "topic_partition",
            "tracking_key",
            "payload",
            "arrival_ms",
        )
        self._segments.add(batch_number, with_offsets)

    def next_number(self) -> int:
        """Return the batch number from which a new producer should resume."""
        last_number = self._segments.last_number()
        return 0 if last_number is None else last_number + 1

    def read(self) -> DataFrame:
        """Read all published messages, excluding heartbeats, in the `request_messages` schema."""
        return self._segments.read().dropna(subset="message_offset")

    def stream(self) -> DataFrame:
        """Read messages and heartbeats as a stream for a meter to consume."""
        reader = self._spark.readStream.schema(REQUEST_MESSAGES.schema)
        return reader.option("recursiveFileLookup", True).parquet(self._path)


def _assign_blocks(messages: DataFrame, num_blocks: int, path: str) -> DataFrame:
    """Add a `block` id and `before`, the topic partition's message count in preceding blocks.

    Range boundaries are sampled, so the blocks are materialized at `path` to keep both sides of
    the join consistent.
    """
    # Use the source Spark partition id as a tiebreaker to split identical messages across blocks.
    range_partitioned = messages.withColumn(
        "block", F.spark_partition_id()
    ).repartitionByRange(num_blocks, "topic_partition", *LOG_ORDER, "block")
    staged = write_and_read(
        range_partitioned.withColumn("block", F.spark_partition_id()), path
    )
    keys = ["topic_partition", "block"]
    running_count = F.sum("count").over(
        Window.partitionBy("topic_partition").orderBy("block")
    )
    block_offsets = (
        staged.groupBy(keys)
        .count()
        .select(*keys, (running_count - F.col("count")).alias("before"))
    )
    return staged.join(F.broadcast(block_offsets), keys).repartitionById(
        num_blocks, "block"
    )


def subscribe(spark: SparkSession, options: dict[str, str]) -> DataFrame:
    """Read a Kafka topic as a stream of broker records, with options from `build_reader_options`.

    One reader consumes every partition of the topic. For more parallelism set `minPartitions`;
    a second reader would receive every message again and double-count it.
    """
    return from_kafka_rows(spark.readStream.format("kafka").options(**options).load())


def build_reader_options(
    bootstrap_servers: str,
    topic: str = DEFAULT_TOPIC,
    start_ms: int | None = None,
    **overrides: str,
) -> dict[str, str]:
    """Build options for `subscribe`. A query without checkpointed offsets starts at `start_ms`.

    If neither `start_ms` nor `overrides` sets a starting position, it starts at the latest offsets.
    """
    options = {"kafka.bootstrap.servers": bootstrap_servers, "subscribe": topic}
    if start_ms is not None:
        # Partitions with no messages since the starting timestamp fall back to the latest offset.
        options["startingTimestamp"] = str(max(start_ms, 0))
        options["startingOffsetsByTimestampStrategy"] = "latest"
    return options | overrides


def from_kafka_rows(rows: DataFrame) -> DataFrame:
    """Map Kafka source columns to the `tables.BROKER_RECORDS` schema."""
    return rows.select(
        F.col("offset").alias("record_offset"),
        "topic",
        F.col("partition").alias("topic_partition"),
        F.col("key").alias("key_bytes"),
        F.col("value").alias("value_bytes"),
        F.col("timestamp").alias("broker_time"),
    )


def decode_records(records: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Decode the records that exactly match `topic` into text messages.

    Malformed content neither raises an error nor causes a record to be dropped.
    """
    return records.filter(F.col("topic") == topic).select(
        "topic_partition",
        F.col("record_offset").alias("message_offset"),
        wire.decode_utf8(F.col("key_bytes")).alias("tracking_key"),
        wire.decode_utf8(F.col("value_bytes")).alias("payload"),
        F.unix_millis("broker_time").alias("arrival_ms"),
    )


def to_kafka_rows(messages: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Convert messages to the Kafka sink schema. The sink partitions them by key."""
    return messages.select(
        F.lit(topic).alias("topic"),
        F.col("tracking_key").cast("binary").alias("key"),
        F.col("payload").cast("binary").alias("value"),
    )


def publish_to_folders(
    messages: DataFrame,
    path: str,
    num_partitions: int = DEFAULT_PARTITIONS,
    per_site: bool = False,
) -> DataFrame:
    """Write messages partitioned by `topic_partition` and read them back.

    With `per_site`, the partitions are nested under one topic folder per `site`. Rebalancing
    splits skewed partitions across tasks and coalesces small ones.
    """
    partition_cols = {"topic": wire.site_label("site")} if per_site else {}
    partition_cols["topic_partition"] = wire.partition_for_key(
        "tracking_key", num_partitions
    )
    return write_and_read(
        messages.withColumns(partition_cols).hint("rebalance", *partition_cols),
        path,
        *partition_cols,
    )
