"""Offset tracking for meters, stored by consumer group and independent of any checkpoint.

A checkpoint is only compatible with the settings it was created with. A *run* is a group's
consumption under one checkpoint; each new run resumes from the previous run's final offsets.
Each micro-batch appends its offset ranges and totals as plain Parquet, aggregated on read.
"""

from __future__ import annotations

from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hitmeter.files import Folder, Journal
from hitmeter.operators.admission import classify_messages
from hitmeter.settings import DEFAULT_TOPIC, MeterSettings, StreamSettings

RUNS_SCHEMA = (
    "run_number INT, topic_partition INT, first_offset BIGINT, next_offset BIGINT, "
    "records BIGINT, accepted_hits BIGINT"
)


class ConsumerGroup:
    """Tracks a group's committed offsets for one topic. `name` defaults to the Spark app name."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        topic: str = DEFAULT_TOPIC,
        name: str | None = None,
    ) -> None:
        name = name or spark.sparkContext.appName
        folder = f"{path}/group-{quote(name, safe='')}/topic-{quote(topic, safe='')}"
        if Folder(spark, folder).exists("versions"):
            raise ValueError(f"{folder} holds positions in an older layout")
        self._spark = spark
        self._consumed = Folder(spark, f"{folder}/consumed")
        self._begun = Journal(spark, f"{folder}/runs")

    def runs(self) -> DataFrame:
        """Return the offset range and totals for each run and each partition it consumed from."""
        batch_paths = (
            f"{self._consumed.path}/{name}" for name in self._consumed.names()
        )
        return _totals(self._spark.read.schema(RUNS_SCHEMA).parquet(*batch_paths))

    def positions(self) -> dict[int, int]:
        """Return the next offset for each partition that has been read."""
        return dict(self.runs().groupBy("topic_partition").max("next_offset").collect())

    def join(
        self, stream_settings: StreamSettings, settings: MeterSettings
    ) -> ConsumerRun:
        """Get or create the run for a checkpoint. A new run fences the previous one."""
        run_journal = Journal(self._spark, f"{stream_settings.checkpoint}/consumer")
        if not run_journal.last():
            number = self._begun.last().get("run", 0) + 1
            self._begun.append({"run": number})
            run_journal.append(
                {"run": number, "start": sorted(self.positions().items())}
            )
        number = run_journal.last()["run"]
        start_offsets = dict(run_journal.last()["start"])
        return ConsumerRun(self._consumed, self._begun, number, start_offsets, settings)


class ConsumerRun:
    """Filters out messages consumed by earlier runs and commits offsets as a meter progresses."""

    def __init__(
        self,
        commits_folder: Folder,
        group_journal: Journal,
        number: int,
        start: dict[int, int],
        settings: MeterSettings,
    ) -> None:
        self.number = number
        self._consumed = commits_folder
        self._begun = group_journal
        self._start, self._settings = start, settings

    def unread(self, messages: DataFrame) -> DataFrame:
        """Return the messages at or after the run's starting offsets, plus all heartbeats."""
        if not self._start:
            return messages
        map_args = (value for position in self._start.items() for value in position)
        start_offsets = F.create_map(
            *(F.lit(value).cast("bigint") for value in map_args)
        )
        is_consumed = F.col("message_offset") < start_offsets[F.col("topic_partition")]
        return messages.filter(~is_consumed.eqNullSafe(True))

    def acknowledge(self, messages: DataFrame, batch_id: int) -> None:
        """Commit a micro-batch's offsets and totals. Committing the same batch again is a no-op.

        Raises RuntimeError if a later run has taken over, so a zombie meter cannot keep counting.
        """
        batch_name = f"run-{self.number}-batch-{batch_id}"
        if messages.isEmpty():
            return
        if (latest_run := self._begun.last()["run"]) != self.number:
            raise RuntimeError(
                f"run {latest_run} has taken the group over from run {self.number}"
            )
        if self._consumed.exists(batch_name):
            return
        consumed = classify_messages(messages, self._settings).select(
            F.lit(self.number).alias("run_number"),
            "topic_partition",
            F.col("message_offset").alias("first_offset"),
            (F.col("message_offset") + 1).alias("next_offset"),
            F.lit(1).alias("records"),
            F.when(~F.col("stale"), F.col("hits")).otherwise(0).alias("accepted_hits"),
        )
        totals = _totals(consumed).to(StructType.fromDDL(RUNS_SCHEMA))
        # coalesce(1) would run the aggregation of all partitions in the single write task.
        self._consumed.write_table(batch_name, totals.repartition(1))


def _totals(consumed: DataFrame) -> DataFrame:
    return consumed.groupBy("run_number", "topic_partition").agg(
        F.min("first_offset").alias("first_offset"),
        F.max("next_offset").alias("next_offset"),
        F.sum("records").alias("records"),
        F.sum("accepted_hits").alias("accepted_hits"),
    )
