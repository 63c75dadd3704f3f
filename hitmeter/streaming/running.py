"""Helpers to start and monitor streaming queries and restart them on failure."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from time import monotonic, sleep

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress
from pyspark.sql.types import StructType

from hitmeter.files import Folder, overwrite_partitions
from hitmeter.functions.ticks import format_interval
from hitmeter.session import is_local
from hitmeter.settings import RestartBudget, StreamSettings

logger = logging.getLogger(__name__)

POLL_INTERVAL_S = 0.25
GRACE_PERIOD_S = 5
SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
# A cluster's executors may still be registering when a query starts.
MIN_CLUSTER_CORES = 8

# Applied to every query unless overridden in the session config.
STREAMING_DEFAULTS = {
    # State grows with the number of keys and must not be limited by the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Without this, every message of a hot key is shuffled to the task that holds its session.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}
SINGLE_MACHINE_DEFAULTS = {
    # On local disk, the default manager spawns a process for every checkpoint file it renames.
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
}


def append_to_table(
    rows: DataFrame, path: str, stream: StreamSettings, role: str
) -> StreamingQuery:
    """Start a query that appends `rows` to a Parquet table with exactly-once semantics.

    `role` identifies the query within its job and is used in the query name and checkpoint path.
    """
    writer = rows.writeStream.format("parquet").option("path", path)
    return _start(rows.sparkSession, writer, stream, role)


def start_foreach_nonempty_batch(
    rows: DataFrame,
    handle: Callable[..., None],
    stream: StreamSettings,
    role: str,
    mode: str = "append",
    figures: Sequence[Column] = (),
) -> StreamingQuery:
    """Start a query that calls `handle` on each non-empty micro-batch. See `handle_if_any`."""
    handle_batch = partial(handle_if_any, handle=handle, figures=figures)
    return start_foreach_batch(rows, handle_batch, stream, role, mode)


def start_foreach_batch(
    rows: DataFrame,
    handle: Callable[[DataFrame, int], None],
    stream: StreamSettings,
    role: str,
    mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls `handle` with each micro-batch and its batch ID.

    `handle` must evaluate the batch once. After a failure, the last batch is replayed with the
    same rows and ID.
    """
    writer = rows.writeStream.outputMode(mode).foreachBatch(handle)
    return _start(rows.sparkSession, writer, stream, role)


def handle_if_any(
    rows: DataFrame,
    batch_id: int,
    handle: Callable[..., None],
    figures: Sequence[Column] = (),
) -> None:
    """Call `handle` with the batch, its ID and the `figures` aggregates, skipping empty batches.

    The batch is computed once and cached, in the same pass that evaluates the aggregates.
    """
    with cached(rows):
        row_count, *agg_values = rows.agg(F.count("*"), *figures).first()
        if row_count:
            handle(rows, batch_id, *agg_values)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of the context and unpersist on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def has_unfinished_batch(
    spark: SparkSession, stream: StreamSettings, role: str
) -> bool:
    """Return whether a stopped query's checkpoint has an uncommitted micro-batch."""
    last_started_id, last_committed_id = (
        max(
            map(int, Folder(spark, f"{stream.checkpoint}/{role}/{log}").names()),
            default=-1,
        )
        for log in ("offsets", "commits")
    )
    return last_started_id > last_committed_id


def read_watermark_ms(
    spark: SparkSession, stream: StreamSettings, role: str, batch_id: int
) -> int:
    """Read a micro-batch's watermark from the offset log and subtract the clock shift."""
    if batch_id < 0:
        return -stream.clock_shift_ms
    entry = Folder(spark, f"{stream.checkpoint}/{role}/offsets").read_text(
        str(batch_id)
    )
    return json.loads(entry.splitlines()[1])["batchWatermarkMs"] - stream.clock_shift_ms


def write_batch_output(rows: DataFrame, path: str, batch_id: int) -> None:
    """Write a micro-batch idempotently. A replayed batch overwrites its own partition."""
    overwrite_partitions(
        rows.withColumn("micro_batch", F.lit(batch_id)), path, "micro_batch"
    )


def read_output(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """Read a streaming job's output at `path`, or an empty DataFrame if there is none yet."""
    reader = spark.read.schema(schema)
    empty_df = reader.parquet()
    if not Folder(spark, path).exists():
        return empty_df
    return reader.parquet(path).select(*empty_df.columns)


@contextmanager
def stopping(queries: Sequence[StreamingQuery]) -> Iterator[Sequence[StreamingQuery]]:
    """Stop all `queries` when the context exits, including on error."""
    try:
        yield queries
    finally:
        for query in queries:
            query.stop()


def late_rows(progress: StreamingQueryProgress) -> int:
    """Return the number of rows dropped by the watermark in a micro-batch."""
    return sum(
        operator.numRowsDroppedByWatermark for operator in progress.stateOperators
    )


def wait_for(
    queries: Sequence[StreamingQuery],
    timeout_s: float = float("inf"),
    until: Callable[[StreamingQueryProgress], bool] | None = None,
) -> None:
    """Run the queries until they terminate, time out, or a progress update satisfies `until`.

    If one query fails, all are stopped and the exception is raised. Logs a warning when the
    watermark drops late rows.
    """
    with stopping(queries):
        for progress in _poll_progress(queries, monotonic() + timeout_s):
            if late_rows(progress):
                logger.warning("micro-batch %d dropped late rows", progress.batchId)
            if until and until(progress):
                break
        for query in queries:
            _stop_between_batches(query)


def run_with_restarts(
    run_job: Callable[[], None], budget: RestartBudget = RestartBudget()
) -> int:
    """Call `run_job`, retrying on streaming query failures, and return the number of restarts.

    Re-raises the exception if another restart would exceed `budget`.
    """
    restarts = 0
    failure_times: list[float] = []
    while True:
        try:
            run_job()
        except StreamingQueryException as exc:
            now = monotonic()
            failure_times = [
                ts for ts in failure_times if now - ts < budget.within_s
            ] + [now]
            if len(failure_times) > budget.restarts:
                raise
            restarts += 1
            logger.warning("restart %d after: %s", restarts, _summarize_failure(exc))
        else:
            return restarts


def _poll_progress(
    queries: Sequence[StreamingQuery], deadline: float
) -> Iterator[StreamingQueryProgress]:
    """Yield new progress updates until all queries terminate or the deadline passes."""
    last_progress_ts = dict.fromkeys(queries, "")
    while last_progress_ts and monotonic() < deadline:
        for query in list(last_progress_ts):
            terminated = query.awaitTermination(POLL_INTERVAL_S)
            for progress in query.recentProgress:
                if progress.timestamp > last_progress_ts[query]:
                    last_progress_ts[query] = progress.timestamp
                    yield progress
            if terminated:
                del last_progress_ts[query]


def _stop_between_batches(query: StreamingQuery) -> None:
    """Give the active micro-batch a grace period to finish, then stop the query.

    Interrupting a micro-batch loses no data, but it fills the log with errors.
    """
    deadline = monotonic() + GRACE_PERIOD_S
    while query.isActive and query.status["isTriggerActive"] and monotonic() < deadline:
        sleep(0.01)
    query.stop()


def _summarize_failure(exc: StreamingQueryException) -> str:
    """Return the cause of a failure without the query plan or stack traces."""
    cause = str(exc).partition("=== Streaming Query ===")[0]
    lines = [line for line in cause.splitlines() if line and not line[0].isspace()]
    return lines[-1] if lines else cause


def _start(
    spark: SparkSession, writer: DataStreamWriter, stream: StreamSettings, role: str
) -> StreamingQuery:
    writer = writer.option("checkpointLocation", f"{stream.checkpoint}/{role}")
    if stream.name:
        writer = writer.queryName(f"{stream.name}-{role}")
    if stream.single_batch:
        writer = writer.trigger(once=True)
    elif stream.trigger_ms is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=format_interval(stream.trigger_ms))
    with _temporary_query_settings(spark, stream):
        return writer.start()


@contextmanager
def _temporary_query_settings(
    spark: SparkSession, stream: StreamSettings
) -> Iterator[None]:
    """Apply the streaming config to the session and restore the original values on exit.

    Restoring is safe because a query copies the session config when it starts.
    """
    defaults = {
        **STREAMING_DEFAULTS,
        **(SINGLE_MACHINE_DEFAULTS if is_local(spark) else {}),
    }
    overrides = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    overrides[SHUFFLE_PARTITIONS_SETTING] = str(
        stream.state_partitions or _choose_state_partitions(spark)
    )
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    try:
        for key, value in overrides.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _choose_state_partitions(spark: SparkSession) -> int:
    """Return the state partition count, capped at the core count unless dynamic allocation is on.

    Each state store adds a commit to every micro-batch and a task to every downstream stage,
    since Spark does not coalesce shuffle partitions in a stateful query.
    """
    partitions = int(spark.conf.get(SHUFFLE_PARTITIONS_SETTING))
    cores = spark.sparkContext.defaultParallelism
    if is_local(spark):
        return min(partitions, cores)
    if spark.conf.get("spark.dynamicAllocation.enabled", "false").lower() == "true":
        return partitions
    return min(partitions, max(cores, MIN_CLUSTER_CORES))
