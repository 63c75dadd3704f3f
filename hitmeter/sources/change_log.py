"""The backfilled change log: a Parquet table partitioned by UTC date."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from hitmeter.files import Folder, overwrite_partitions
from hitmeter.operators.backfill import rebuild_changes
from hitmeter.operators.counters import CHANGE_SCHEMA
from hitmeter.settings import DEFAULT_SETTINGS, MeterSettings


class DatedChangeLog:
    """Event-time change log for all sites. Each partition depends only on the request log."""

    def __init__(
        self, spark: SparkSession, path: str, settings: MeterSettings = DEFAULT_SETTINGS
    ) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)
        self._settings = settings

    def exists(self) -> bool:
        """Return whether any date partition has been built."""
        return bool(self._folder.names())

    def build(self, request_log: DataFrame) -> None:
        """Write a partition for every date covered by the request log."""
        overwrite_partitions(
            rebuild_changes(request_log, self._settings), self._folder.path, "tick_date"
        )

    def rebuild(self, request_log: DataFrame, date: dt.date) -> None:
        """Overwrite one date partition, leaving all others untouched.

        If the request log yields no changes for an existing partition, it is assumed to be the
        wrong input: the partition is preserved and ValueError is raised.
        """
        changes = rebuild_changes(request_log, self._settings, date)
        written = overwrite_partitions(changes, self._folder.path, "tick_date")
        if not written and f"tick_date={date}" in self._folder.names():
            raise ValueError(
                f"the request log has nothing for {date}, which was built before"
            )

    def read(self) -> DataFrame:
        """Read all changes, including the `tick_date` partition column."""
        reader = self._spark.read.schema(f"{CHANGE_SCHEMA}, tick_date DATE")
        return reader.parquet(self._folder.path)
