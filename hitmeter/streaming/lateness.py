"""Side outputs for late rows, which arrive after their window has closed.

Spark's stateful operators drop late rows and report only their count. This module unions a
query's input with its results so that both pass through the same micro-batches, then compares
the input with the same watermark Spark used. Each row is therefore either fully counted or
written to the side output.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hitmeter.functions.ticks import next_tick
from hitmeter.settings import StreamSettings
from hitmeter.sources.tables import LIMIT_CHECKS, REQUEST_MESSAGES
from hitmeter.streaming.clock import drop_heartbeats
from hitmeter.streaming.running import (
    append_to_table,
    cached,
    start_foreach_batch,
    read_output,
    read_watermark_ms,
    write_batch_output,
)

BatchHandler = Callable[[DataFrame, int], None]

RESULTS = "results"
MESSAGES = "messages"
CALLS = "calls"


@dataclass(frozen=True)
class MonitoredInput:
    """A query input and the watermark value at which each of its rows is considered late."""

    kind: str
    rows: DataFrame
    closes_ms: Column

    @classmethod
    def messages(cls, messages: DataFrame, closes_ms: Column) -> MonitoredInput:
        """Monitor request topic messages. Heartbeats are never considered late."""
        return cls(MESSAGES, drop_heartbeats(messages), closes_ms)

    @classmethod
    def calls(cls, calls: DataFrame, closes_ms: Column) -> MonitoredInput:
        """Monitor rate limiter calls. Heartbeats (null `check_id`) are never considered late."""
        return cls(CALLS, calls.filter(F.isnotnull("check_id")), closes_ms)


def start_with_late_capture(
    results: DataFrame,
    inputs: Sequence[MonitoredInput],
    handle: BatchHandler,
    stream: StreamSettings,
    role: str,
    mode: str = "append",
    acknowledge: BatchHandler | None = None,
) -> StreamingQuery:
    """Run `start_foreach_batch` on `results`, writing each input's late rows to a side output.

    If given, `acknowledge` is called with each micro-batch's messages after its results have
    been handled.
    """
    if stream.in_order and not acknowledge:
        return start_foreach_batch(results, handle, stream, role, mode)
    spark = results.sparkSession
    kinds = [monitored.kind for monitored in inputs]

    def route_batch(batch: DataFrame, batch_id: int) -> None:
        is_late = F.col("closes_ms") <= read_watermark_ms(
            spark, stream, role, batch_id - 1
        )
        with cached(
            batch if acknowledge else batch.filter(F.isnotnull(RESULTS) | is_late)
        ) as df:
            late_df = df.filter(is_late)
            for kind, late_count in zip(
                kinds, late_df.agg(*map(F.count, kinds)).first()
            ):
                if late_count:
                    write_batch_output(
                        _select_kind(late_df, kind), _path(stream, kind), batch_id
                    )
            handle(_select_kind(df, RESULTS), batch_id)
            if acknowledge:
                acknowledge(_select_kind(df, MESSAGES), batch_id)

    combined = results.select(F.struct("*").alias(RESULTS))
    for monitored in inputs:
        columns = F.struct("*").alias(monitored.kind), monitored.closes_ms.alias(
            "closes_ms"
        )
        combined = combined.unionByName(
            monitored.rows.select(*columns), allowMissingColumns=True
        )
    return start_foreach_batch(combined, route_batch, stream, role, mode)


def start_append_with_late_capture(
    results: DataFrame,
    monitored: MonitoredInput,
    path: str,
    stream: StreamSettings,
    role: str,
    acknowledge: BatchHandler | None = None,
) -> StreamingQuery:
    """Start appending `results` to a Parquet table exactly once, capturing late input rows."""
    if stream.in_order and not acknowledge:
        return append_to_table(results, path, stream, role)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch_output(batch, path, batch_id)

    return start_with_late_capture(
        results, [monitored], write_batch, stream, role, acknowledge=acknowledge
    )


def start_with_side_output(
    results: DataFrame,
    messages: DataFrame,
    handle: BatchHandler,
    stream: StreamSettings,
    role: str,
    window_ms: int,
    acknowledge: BatchHandler | None = None,
) -> StreamingQuery:
    """Run `start_with_late_capture` on results of tumbling arrival-time windows of `window_ms`."""
    monitored = MonitoredInput.messages(messages, next_tick("arrival_ms", window_ms))
    return start_with_late_capture(
        results, [monitored], handle, stream, role, acknowledge=acknowledge
    )


def read_late_messages(spark: SparkSession, stream: StreamSettings) -> DataFrame:
    """Read the unmodified late messages from a job's side output."""
    return read_output(spark, _path(stream, MESSAGES), REQUEST_MESSAGES.schema)


def read_late_calls(spark: SparkSession, stream: StreamSettings) -> DataFrame:
    """Read the unmodified late calls from a job's side output."""
    return read_output(spark, _path(stream, CALLS), LIMIT_CHECKS.schema)


def _select_kind(df: DataFrame, kind: str) -> DataFrame:
    return df.filter(F.isnotnull(kind)).select(f"{kind}.*")


def _path(stream: StreamSettings, kind: str) -> str:
    base_path = (stream.late_output or f"{stream.checkpoint}/late").rstrip("/")
    return base_path if kind == MESSAGES else f"{base_path}_{kind}"
