"""Versioned Parquet tables with atomic commits."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, field
from itertools import islice
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hitmeter.files import Folder, Journal


@dataclass(frozen=True)
class _Version:
    number: int = 0
    # Maps each part's folder to the number of commits it contains, oldest first.
    parts: dict[str, int] = field(default_factory=dict)
    step: int | None = None
    note: Any = None


class VersionedTable:
    """A table that supports a single writer and concurrent readers.

    Each commit writes a new Parquet folder before recording it in a version file.
    A failed write therefore leaves the table unchanged.

    Args:
        key: Primary key columns; required for upserts.
        precedence: Ordering columns for deduplication. For each key, the row with the highest
            values is kept. Ties go to the most recent write.
        max_parts: Compaction threshold. Each upsert appends a part until there are this many.
            The next one compacts the recent parts, plus any older parts they have outgrown.
        grace: Number of subsequent commits for which a previously read DataFrame stays valid.
            After that, the writer deletes superseded parts, but only those it wrote itself.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str] = (),
        precedence: Sequence[str] = (),
        max_parts: int = 32,
        grace: int = 64,
    ) -> None:
        self._spark = spark
        self._parts = Folder(spark, f"{path}/parts")
        self._schema = schema
        self._key = key
        self._precedence = precedence
        self._max_parts = max_parts
        self._grace = grace
        self._superseded: deque[set[str]] = deque()
        self._versions = Journal(spark, f"{path}/versions")

    def read(self) -> DataFrame:
        """Read the current snapshot of the table."""
        parts = self._current().parts
        rows = self._read_parts(parts)
        return (self._winners(rows) if len(parts) > 1 else rows).drop("_version")

    def has_step(self, step: int) -> bool:
        """Return whether this step or a later one has been committed.

        Steps are increasing numbers chosen by the caller, such as micro-batch ids. They are
        used to detect replayed input.
        """
        last_step = self._current().step
        return last_step is not None and step <= last_step

    def note(self) -> Any:
        """Return the JSON metadata stored with the latest commit, if any."""
        return self._current().note

    def replace(
        self, rows: DataFrame, step: int | None = None, note: Any = None
    ) -> None:
        """Overwrite the table with `rows`."""
        current = self._current()
        self._commit(current, self._stamped(rows, current), {}, step, note)

    def upsert(
        self, rows: DataFrame, step: int | None = None, note: Any = None
    ) -> None:
        """Insert or update `rows`, which must be unique by key."""
        current = self._current()
        rows, retained_parts = self._stamped(rows, current), current.parts
        if len(retained_parts) >= self._max_parts:
            retained_parts = self._settled_parts(current)
            rows_to_compact = self._read_parts(
                [part for part in current.parts if part not in retained_parts]
            )
            rows = self._winners(rows_to_compact.unionByName(rows))
        self._commit(current, rows, retained_parts, step, note)

    def _current(self) -> _Version:
        return _Version(**self._versions.last())

    def _settled_parts(self, current: _Version) -> dict[str, int]:
        """Return the parts to exclude from compaction.

        Parts are taken oldest first, while each has more commits than all later parts combined.
        """
        retained_parts, later_commits = {}, current.number
        for part, num_commits in islice(current.parts.items(), self._max_parts // 2):
            later_commits -= num_commits
            if num_commits <= later_commits:
                break
            retained_parts[part] = num_commits
        return retained_parts

    def _read_parts(self, parts: Iterable[str]) -> DataFrame:
        reader = self._spark.read.schema(f"{self._schema}, _version BIGINT")
        return reader.parquet(*(f"{self._parts.path}/{part}" for part in parts))

    def _stamped(self, rows: DataFrame, current: _Version) -> DataFrame:
        versioned = rows.withColumn("_version", F.lit(current.number + 1))
        return versioned.to(self._read_parts([]).schema)

    def _winners(self, rows: DataFrame) -> DataFrame:
        # Each part has at most one row per key, so the window partitions are small.
        sort_order = [F.desc(column) for column in (*self._precedence, "_version")]
        row_number = F.row_number().over(
            Window.partitionBy(*self._key).orderBy(*sort_order)
        )
        return (
            rows.withColumn("_place", row_number)
            .filter(F.col("_place") == 1)
            .drop("_place")
        )

    def _commit(
        self,
        current: _Version,
        rows: DataFrame,
        retained_parts: dict[str, int],
        step: int | None,
        note: Any,
    ) -> None:
        version_number = current.number + 1
        new_part = self._parts.new_child(f"{version_number:010d}")
        rows.write.parquet(f"{self._parts.path}/{new_part}")
        parts = {
            **retained_parts,
            new_part: version_number - sum(retained_parts.values()),
        }
        version = _Version(
            version_number, parts, current.step if step is None else step, note
        )
        self._versions.append(asdict(version))
        self._superseded.append(current.parts.keys() - parts.keys())
        if len(self._superseded) > self._grace:
            for expired_part in self._superseded.popleft():
                self._parts.take_back(expired_part)
