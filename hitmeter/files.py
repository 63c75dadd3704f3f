"""Helpers for directories, metadata files and Parquet tables on the cluster's file system."""

from __future__ import annotations

import json
import math
import uuid
from collections import deque
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

MAX_RETAINED_RECORDS = 4
OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
OPEN_FILES_PER_TASK = 16
# Each open file buffers one row group.
ROW_GROUP_BYTES = 16 * 2**20


class Folder:
    """A directory on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._jvm = spark.sparkContext._jvm
        self._root = self._jvm.org.apache.hadoop.fs.Path(path)
        self._fs = self._root.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        self._made: set[str] = set()

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._fs.mkdirs(self._root)

    def temporary_child(self) -> str:
        """Create a unique subdirectory, deleted on application exit, and return its path."""
        name = self.new_child("scratch")
        self._fs.mkdirs(self._entry(name))
        self._fs.deleteOnExit(self._entry(name))
        return f"{self.path}/{name}"

    def exists(self, name: str = ".") -> bool:
        """Return whether the entry `name` exists (default: the directory itself)."""
        return self._fs.exists(self._entry(name))

    def names(self) -> list[str]:
        """Return sorted non-hidden entry names, or an empty list if the directory is missing."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._root)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def move_in(self, source: str, name: str) -> None:
        """Move the file or directory `source` into this directory as `name` with one rename."""
        target_path = self._entry(name)
        source_path = self._jvm.org.apache.hadoop.fs.Path(source)
        if self._fs.exists(target_path) or not self._fs.rename(
            source_path, target_path
        ):
            raise OSError(f"cannot move {source} to {self.path}/{name}")

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file with the same guarantees as `write_bytes`."""
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write a small file atomically, failing if it already exists."""
        staging_name = f"_{uuid.uuid4().hex}"
        stream = self._fs.create(self._entry(staging_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move_in(f"{self.path}/{staging_name}", name)
        self._made.add(name)

    def write_table(self, name: str, rows: DataFrame) -> None:
        """Write a Parquet table atomically, failing if it already exists."""
        staging_path = f"{self.path}/_{uuid.uuid4().hex}"
        rows.write.parquet(staging_path)
        self.move_in(staging_path, name)
        self._made.add(name)

    def new_child(self, prefix: str) -> str:
        """Generate a unique subdirectory name for the caller to write to."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._made.add(name)
        return name

    def take_back(self, name: str) -> None:
        """Delete an entry if this instance created it; otherwise do nothing."""
        if name in self._made:
            self._made.remove(name)
            self._fs.delete(self._entry(name), True)

    def read_text(self, name: str) -> str:
        """Read a small text file."""
        stream = self._fs.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def _entry(self, name: str) -> Any:
        return self._jvm.org.apache.hadoop.fs.Path(self._root, name)


class Journal:
    """A log of small, versioned JSON records in a directory, where only the latest is read.

    Each writer retains only the most recent `MAX_RETAINED_RECORDS` of its own records.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = Folder(spark, path)
        self._count = 0
        self._last: dict[str, Any] = {}

    def last(self) -> dict[str, Any]:
        """Return the latest record, or an empty dict if there is none."""
        if (version := self._newest()) > self._count:
            self._count, self._last = version, json.loads(
                self._folder.read_text(self._name(version))
            )
        return self._last

    def append(self, record: dict[str, Any]) -> None:
        """Append a record, failing if another writer has appended since `last` was called."""
        if self._newest() != self._count:
            raise OSError(f"another writer has added to {self._folder.path}")
        self._folder.write_text(
            self._name(self._count + 1), json.dumps(record, indent=2)
        )
        self._count, self._last = self._count + 1, record
        self._folder.take_back(self._name(self._count - MAX_RETAINED_RECORDS))

    def first(self, record: dict[str, Any]) -> dict[str, Any]:
        """Append `record` only if the journal is empty, then return the latest record."""
        if not self.last():
            self.append(record)
        return self._last

    def _newest(self) -> int:
        names = self._folder.names()
        if not all(name.endswith(".json") for name in names):
            raise OSError(f"{self._folder.path} holds more than a journal's records")
        return max((int(name.removesuffix(".json")) for name in names), default=0)

    @staticmethod
    def _name(version: int) -> str:
        return f"{version:010d}.json"


class Segments:
    """A directory of write-once Parquet tables that share a schema, each with a numeric id."""

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self._folder = Folder(spark, path)
        self._reader = spark.read.schema(schema)
        self._numbers = deque(sorted(map(int, self._folder.names())))

    def last_number(self) -> int | None:
        """Return the highest segment id, or None if there are no segments."""
        return self._numbers[-1] if self._numbers else None

    def add(self, segment_id: int, rows: DataFrame) -> None:
        """Write a segment only if its id exceeds the latest one, making retries idempotent."""
        if not self._numbers or segment_id > self._numbers[-1]:
            self._folder.write_table(str(segment_id), rows)
            self._numbers.append(segment_id)

    def read(self, after: float = -math.inf, before: float = math.inf) -> DataFrame:
        """Read segments with ids strictly between `after` and `before`, scanning no others."""
        selected_ids = (
            segment_id for segment_id in self._numbers if after < segment_id < before
        )
        return self._reader.parquet(
            *(f"{self._folder.path}/{segment_id}" for segment_id in selected_ids)
        )

    def forget(self, max_id: int) -> None:
        """Stop tracking segments up to and including `max_id`; delete those this instance wrote."""
        while self._numbers and self._numbers[0] <= max_id:
            self._folder.take_back(str(self._numbers.popleft()))


def write_and_read(rows: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write `rows` as a new Parquet table and read it back. Fails if the table already exists."""
    if partition_by:
        write_partitioned_table(rows, path, *partition_by)
    else:
        rows.write.parquet(path)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


def overwrite_partitions(rows: DataFrame, path: str, partition_col: str) -> int:
    """Write `rows` with dynamic partition overwrite and return the row count.

    Partitions not present in `rows` are left unchanged.
    """
    observation = Observation()
    writer = rows.observe(observation, F.count("*").alias("rows")).write
    writer.option("partitionOverwriteMode", "dynamic").parquet(
        path, "overwrite", partition_col
    )
    return observation.get["rows"]


def write_partitioned_table(
    rows: DataFrame, path: str, *partition_by: str, **options: Any
) -> None:
    """Write a new partitioned Parquet table, passing `options` to the writer.

    Concurrent output writers keep one file open per partition directory, so a task sorts its
    rows only if it hits the open file limit.
    """
    conf = rows.sparkSession.conf
    configured_limit = conf.get(OPEN_FILES_SETTING, None)
    conf.set(OPEN_FILES_SETTING, configured_limit or OPEN_FILES_PER_TASK)
    try:
        writer = rows.write.option("parquet.block.size", ROW_GROUP_BYTES).options(
            **options
        )
        writer.partitionBy(*partition_by).parquet(path)
    finally:
        if configured_limit is None:
            conf.unset(OPEN_FILES_SETTING)
