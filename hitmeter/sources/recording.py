"""A counter store that only records the writes it receives, for dry runs and audits."""

from __future__ import annotations

import uuid
from urllib.parse import urlsplit

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from hitmeter.files import Folder
from hitmeter.functions.documents import DELETE, UPSERT

WRITES_PER_FILE = 200_000
RECORD_SCHEMA = pa.schema(
    {
        "connection": pa.string(),
        "sequence": pa.int64(),
        "doc_id": pa.string(),
        "tick_ms": pa.int64(),
        "op": pa.string(),
        "body": pa.string(),
        "ttl_s": pa.int32(),
    }
)


class RecordingWriter:
    """A `DocumentWriter` that logs writes with sequence numbers to Parquet in a shared folder."""

    def __init__(self, folder: str) -> None:
        has_scheme = urlsplit(folder).scheme
        location = (
            fs.FileSystem.from_uri(folder)
            if has_scheme
            else (fs.LocalFileSystem(), folder)
        )
        self._files, self._folder = location
        self._files.create_dir(self._folder)
        self._name, self._sequence = uuid.uuid4().hex, 0
        self._pending: list[tuple] = []

    def upsert(self, doc_id: str, body: str, tick_ms: int, ttl_s: int) -> None:
        """Record an upsert."""
        self._record(doc_id, tick_ms, UPSERT, body, ttl_s)

    def delete(self, doc_id: str, tick_ms: int) -> None:
        """Record a delete."""
        self._record(doc_id, tick_ms, DELETE, None, None)

    def flush(self) -> None:
        """Flush buffered writes to a new Parquet file, making them visible to readers."""
        if self._pending:
            filename = f"{self._name}-{self._sequence}.parquet"
            table = pa.table(list(zip(*self._pending)), schema=RECORD_SCHEMA)
            pq.write_table(table, f"{self._folder}/_{filename}", filesystem=self._files)
            self._files.move(
                f"{self._folder}/_{filename}", f"{self._folder}/{filename}"
            )
            self._pending = []

    def close(self) -> None:
        """Discard any unflushed writes."""
        self._pending = []

    def _record(self, *values: object) -> None:
        self._pending.append((self._name, self._sequence, *values))
        self._sequence += 1
        if len(self._pending) >= WRITES_PER_FILE:
            self.flush()


def read_recorded_writes(spark: SparkSession, folder: str) -> DataFrame:
    """Read all recorded writes, including duplicates from tasks that ran more than once."""
    Folder(spark, folder).create()
    return spark.read.schema(from_arrow_schema(RECORD_SCHEMA)).parquet(folder)
