"""A streaming token-bucket rate limiter.

Messages are buffered in the state store until the watermark passes them. Each micro-batch then
appends a segment with one row per processed key: the bucket level and the allowed and denied
totals. A bucket that has been idle long enough is full, so only recent segments are read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hitmeter.files import Journal, Segments
from hitmeter.operators.admission import parse_requests
from hitmeter.operators.token_bucket import (
    BUCKET_SCHEMA,
    MESSAGE_ORDER,
    TOTAL_COLUMNS,
    TokenBucket,
)
from hitmeter.settings import StreamSettings
from hitmeter.streaming.clock import with_watermarked_clock, tumbling_window
from hitmeter.streaming.lateness import start_with_side_output
from hitmeter.streaming.running import handle_if_any, read_watermark_ms

QUERY_ROLE = "buckets"


def read_buckets(spark: SparkSession, path: str) -> DataFrame:
    """Return the latest bucket level and cumulative totals for each key."""
    return _merge_segments(Segments(spark, f"{path}/decided", BUCKET_SCHEMA).read())


def start_token_bucket(
    messages: DataFrame,
    path: str,
    stream: StreamSettings,
    bucket: TokenBucket = TokenBucket(),
) -> list[StreamingQuery]:
    """Start rate limiting all valid messages, including stale ones, in arrival order.

    Messages later than `stream.lateness_ms` allows go to the side output unprocessed.
    """
    spark = messages.sparkSession
    config = {"capacity": bucket.capacity, "ms_per_token": bucket.ms_per_token}
    if (stored_config := Journal(spark, f"{path}/shape").first(config)) != config:
        raise ValueError(
            f"the stored levels are of buckets with {stored_config}, not {config}"
        )
    segments = Segments(spark, f"{path}/decided", BUCKET_SCHEMA)

    def update_buckets(batch: DataFrame, batch_id: int, min_arrival_ms: int) -> None:
        # Each segment is numbered by the watermark before which all messages have been processed.
        watermark_ms = read_watermark_ms(spark, stream, QUERY_ROLE, batch_id)
        refill_cutoff_ms = min_arrival_ms - bucket.full
        refilling = segments.read(refill_cutoff_ms, watermark_ms).filter(
            F.col("level_ms") > refill_cutoff_ms
        )
        segments.add(watermark_ms, bucket.apply(batch, _merge_segments(refilling)))

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        handle_if_any(batch, batch_id, update_buckets, [F.min("arrival_ms")])

    finalized_messages = (
        with_watermarked_clock(parse_requests(messages), stream)
        .groupBy("tracking_key", *MESSAGE_ORDER, tumbling_window(stream, 1))
        .agg(F.count("event_ms").alias("copies"))
        .filter(F.col("copies") > 0)
        .drop("window")
    )
    return [
        start_with_side_output(
            finalized_messages, messages, process_batch, stream, QUERY_ROLE, window_ms=1
        )
    ]


def _merge_segments(segments: DataFrame) -> DataFrame:
    return segments.groupBy("tracking_key").agg(
        F.max_by("level", "level_ms").alias("level"),
        F.max("level_ms").alias("level_ms"),
        *(F.sum(name).alias(name) for name in TOTAL_COLUMNS),
    )
