"""Replay an archived table through a streaming job in timestamp order.

Table rows are unordered, so a watermark would drop most of them as late. A replay splits the
table into time slices and delivers them sequentially, so the job only holds state for one or
two slices at a time.

Slices are stored in the job's checkpoint directory, so rerunning the same replay resumes it.
"""

from __future__ import annotations

import math
import uuid
from collections import deque
from collections.abc import Callable, Sequence
from threading import Lock
from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hitmeter.files import Folder, Journal, write_partitioned_table
from hitmeter.functions.ticks import DAY_MS
from hitmeter.operators.windows import TICKS_PER_BLOCK
from hitmeter.scratch import new_output_path, create_scratch_folder
from hitmeter.settings import StreamSettings
from hitmeter.sources.tables import REQUEST_MESSAGES, Table
from hitmeter.streaming.running import late_rows, stopping

MIN_SLICES = 2
# Above this many slices, each input task would write too many small files without a shuffle.
MAX_SLICES_UNSHUFFLED = 16
ROWS_PER_TASK = 500_000
MIN_ROWS_PER_FILE = 10_000
# Spark assigns whole files to tasks, so the load is balanced only if each task gets several.
MAX_ROWS_PER_FILE = ROWS_PER_TASK // 4
# A query retains only its recent progress reports, and each must be checked before it is evicted.
MAX_SLICES_UNCHECKED = 32
# Hashes are summed in chunks of this many bits to avoid 64-bit overflow.
CHECKSUM_BITS = 16
DEFAULT_LANE = 0
QUANTILES = 256
# Allows a replay to start as early as year 1.
CLOCK_SHIFT_MS = 720_000 * DAY_MS


class Replay:
    """A queue of time slices, delivered to a job through a file source directory.

    Args:
        table: The source table, which declares the schema.
        instant: The timestamp column, in epoch milliseconds, used to order rows.
        lane: An optional integer column. Each distinct value gets a separate stream.
    """

    def __init__(
        self,
        spark: SparkSession,
        stream: StreamSettings,
        table: Table = REQUEST_MESSAGES,
        instant: str = "arrival_ms",
        lane: str | None = None,
    ) -> None:
        self._spark = spark
        self._schema = table.schema
        self._instant = instant
        self._lane = lane
        self._folder = f"{stream.checkpoint}/replay/{table.name}"
        self._journal = Journal(spark, f"{self._folder}/journal")
        self._steps: list[dict[str, Any]] = []
        self._waiting: deque[str] = deque()
        self._lanes: set[int] = set()
        self._latest_ms: int | None = None
        self._delivering = Lock()
        self._unchecked = 0

    @classmethod
    def of(
        cls,
        messages: DataFrame,
        stream: StreamSettings,
        slide_ms: int,
        run_on_ms: int = 0,
        lane: str | None = None,
    ) -> Replay:
        """Create a replay of `messages` whose clock runs until `run_on_ms` after the last batch."""
        replay = cls(messages.sparkSession, stream, lane=lane)
        replay.queue(messages)
        replay.tick_through(replay.last_tick_ms(slide_ms) + run_on_ms)
        return replay

    @property
    def latest_ms(self) -> int:
        """The timestamp of the latest queued row, or 0 if there is none."""
        return self._latest_ms or 0

    @property
    def lanes(self) -> list[int]:
        """The lanes of the rows queued so far."""
        return sorted(self._lanes) or [DEFAULT_LANE]

    def stream(self, lane: int = DEFAULT_LANE) -> DataFrame:
        """Return a streaming DataFrame of the rows delivered to `lane`."""
        reader = self._spark.readStream.schema(self._schema).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(self._inbox(lane).path)

    def queue(self, df: DataFrame, slices: int | None = None) -> None:
        """Split `df` into time slices and queue them. Rows must not predate those already queued.

        By default, each slice is sized for one wave of tasks on the cluster. Slice boundaries
        are quantiles, so traffic bursts and outlier timestamps do not produce oversized slices.
        """
        lane = F.col(self._lane) if self._lane else F.lit(DEFAULT_LANE)
        probabilities = F.expr(
            f"array({', '.join(f'{n / QUANTILES}D' for n in range(QUANTILES + 1))})"
        )
        hashed = df.select(self._instant, lane, F.xxhash64(*df.columns))
        shifts = range(0, 64, CHECKSUM_BITS)
        mask = 2**CHECKSUM_BITS - 1
        stats = hashed.toDF("instant", "lane", "hash").agg(
            F.count("*"),
            F.greatest(F.max("instant"), F.lit(self._latest_ms)),
            F.percentile_approx("instant", probabilities, 10 * QUANTILES),
            F.collect_set("lane"),
            *(F.sum(F.shiftright("hash", shift).bitwiseAND(mask)) for shift in shifts),
        )
        row_count, latest_ms, quantiles, lanes, *hash_sums = stats.first()
        checksum = sum((part or 0) << shift for part, shift in zip(hash_sums, shifts))
        self._lanes.update(lanes)
        self._latest_ms = latest_ms

        def write_slices() -> list[str]:
            num_tasks = self._spark.sparkContext.defaultParallelism
            num_slices = slices or max(
                MIN_SLICES, math.ceil(row_count / (num_tasks * ROWS_PER_TASK))
            )
            quantile_positions = np.arange(1, num_slices) / num_slices * QUANTILES
            bounds = [
                int(bound)
                for bound in np.interp(
                    quantile_positions, range(QUANTILES + 1), quantiles
                )
            ]
            slice_index = _bisect_left(F.col(self._instant), bounds)
            sliced_df = df.withColumns({"slice": slice_index, "lane": lane})
            if num_slices > MAX_SLICES_UNSHUFFLED:
                sliced_df = sliced_df.hint("rebalance", "slice", "lane")
            return self._write(
                sliced_df, rows_per_file=math.ceil(row_count / (num_slices * num_tasks))
            )

        description = f"{row_count} rows with checksum {checksum % 2**64:016x}"
        self._enqueue(description, write_slices if row_count else list)

    def tick_through(self, tick_ms: int) -> None:
        """Queue a heartbeat on every lane to close all ticks up to `tick_ms`."""

        def write_heartbeats() -> list[str]:
            heartbeats = self._spark.range(1, numPartitions=1).select(
                F.explode(F.lit(self.lanes)).alias("lane"),
                F.lit(tick_ms).cast("bigint").alias(self._instant),
            )
            if not self._waiting:
                return self._write(heartbeats.withColumn("slice", F.lit(0)))
            heartbeats.write.parquet(
                f"{self._folder}/{self._waiting[-1]}", "append", "lane"
            )
            return []

        self._enqueue(f"a heartbeat at {tick_ms}", write_heartbeats)

    def last_tick_ms(self, slide_ms: int) -> int:
        """Return the batch timestamp of the latest queued row."""
        return (self.latest_ms // slide_ms + 1) * slide_ms

    def deliver(self) -> bool:
        """Move the next slice into the source directories. Return False if the queue is empty."""
        with self._delivering:
            if not self._waiting:
                return False
            slice_dir = Folder(self._spark, f"{self._folder}/{self._waiting.popleft()}")
            for name in slice_dir.names():
                source_dir = self._inbox(int(name.removeprefix("lane=")))
                source_dir.move_in(f"{slice_dir.path}/{name}", uuid.uuid4().hex)
            return True

    def deliver_early(self) -> None:
        """Deliver the next slice early. Call at the end of a single-query job's micro-batch.

        The next micro-batch then reads the new slice in the same pass that closes the previous
        slice's windows. Otherwise Spark runs a no-data micro-batch to close them.
        """
        if self._unchecked < MAX_SLICES_UNCHECKED:
            self._unchecked += self.deliver()

    def check_complete(self, queries: Sequence[StreamingQuery]) -> None:
        """Raise if late rows were dropped by `queries` or during a previous run."""
        self._unchecked = 0
        replay_dir = Folder(self._spark, self._folder)
        reports = (progress for query in queries for progress in query.recentProgress)
        if not replay_dir.exists("incomplete") and any(map(late_rows, reports)):
            replay_dir.write_text(
                "incomplete", "replayed rows came after their window had closed"
            )
        if replay_dir.exists("incomplete"):
            raise RuntimeError(f"{self._folder}: {replay_dir.read_text('incomplete')}")

    def _enqueue(self, description: str, write_slices: Callable[[], list[str]]) -> None:
        """Queue the slices returned by `write_slices`, or reuse those from a previous run."""
        recorded_steps = self._journal.last().get("steps", [])[len(self._steps) :]
        step = (
            recorded_steps[0]
            if recorded_steps
            else {"input": description, "slices": write_slices()}
        )
        if step["input"] != description:
            raise ValueError(
                f"{self._folder} is a replay of {step['input']}, not {description}"
            )
        self._steps.append(step)
        if not recorded_steps:
            self._journal.append({"steps": list(self._steps)})
        self._waiting.extend(step["slices"])

    def _write(self, df: DataFrame, rows_per_file: int = 0) -> list[str]:
        """Write `df` partitioned by `slice` and `lane`, and return the slice paths in order."""
        # Files are read only once, so dictionary encoding and statistics cost more than they save.
        write_options = {
            "maxRecordsPerFile": min(
                max(rows_per_file, MIN_ROWS_PER_FILE), MAX_ROWS_PER_FILE
            ),
            "parquet.enable.dictionary": False,
            "parquet.column.statistics.enabled": False,
        }
        relative_path = f"waiting/{uuid.uuid4().hex}"
        staging_dir = Folder(self._spark, f"{self._folder}/{relative_path}")
        write_partitioned_table(df, staging_dir.path, "slice", "lane", **write_options)
        slice_names = sorted(
            staging_dir.names(), key=lambda name: int(name.removeprefix("slice="))
        )
        return [f"{relative_path}/{name}" for name in slice_names]

    def _inbox(self, lane: int) -> Folder:
        source_dir = Folder(self._spark, f"{self._folder}/delivered/{lane}")
        source_dir.create()
        return source_dir


def play(start: Callable[[], Sequence[StreamingQuery]], *replays: Replay) -> None:
    """Start a job, deliver all queued slices one at a time, then stop it.

    If the job fails, rerunning resumes from the slice it was processing.
    """
    with stopping(start()) as queries:
        while True:
            try:
                for query in queries:
                    query.processAllAvailable()
            finally:
                for replay in replays:
                    replay.check_complete(queries)
            if not sum(replay.deliver() for replay in replays):
                return


def build_replay_settings(checkpoint: str) -> StreamSettings:
    """Build stream settings for a replay, tuned for throughput rather than latency."""
    return StreamSettings(
        checkpoint,
        ticks_per_release=TICKS_PER_BLOCK,
        in_order=True,
        clock_shift_ms=CLOCK_SHIFT_MS,
    )


def resolve_job_locations(
    spark: SparkSession, output: str | None, checkpoint: str | None = None
) -> tuple[str, StreamSettings]:
    """Return a job's output path and stream settings containing its checkpoint location.

    If neither path is given, the job cannot be resumed, so the checkpoint uses scratch space.
    """
    checkpoint = checkpoint or (
        f"{output}/checkpoint" if output else create_scratch_folder(spark)
    )
    return output or new_output_path(spark, "stream"), build_replay_settings(checkpoint)


def _bisect_left(value: Column, bounds: Sequence[int], start_index: int = 0) -> Column:
    """Build a binary search expression that counts the ascending `bounds` less than `value`."""
    if not bounds:
        return F.lit(start_index)
    middle = len(bounds) // 2
    left = _bisect_left(value, bounds[:middle], start_index)
    right = _bisect_left(value, bounds[middle + 1 :], start_index + middle + 1)
    return F.when(value <= bounds[middle], left).otherwise(right)
