"""Counter store jobs: history, maintenance and rate limiter lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitmeter.files import write_and_read
from hitmeter.operators import history, lookups
from hitmeter.scratch import new_output_path
from hitmeter.settings import DEFAULT_SLIDE_MS
from hitmeter.sources.stores import DOCUMENT_COLUMNS, StoreReplica
from hitmeter.sources.tables import (
    API_ACCOUNTS,
    COUNTER_STORE,
    COUNTER_WRITES,
    LIMIT_CHECKS,
    RATE_LIMITS,
)

# 2025-03-11 23:30 UTC
DUMPED_AT_MS = 1_741_735_800_000


def counters_as_of(
    spark: SparkSession, data_dir: str, every_ms: int = 10_000
) -> DataFrame:
    """Return the live documents at each snapshot time, excluding deleted and expired ones."""
    return history.build_snapshots(COUNTER_WRITES.read(spark, data_dir), every_ms)


def cross_site_totals(
    spark: SparkSession, data_dir: str, every_ms: int = DEFAULT_SLIDE_MS
) -> DataFrame:
    """Sum each key's live counters across all sites, as seen by the rate limiters."""
    return history.cross_site_totals(COUNTER_WRITES.read(spark, data_dir), every_ms)


def counter_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's lifetimes, from creation to deletion or expiry."""
    return history.compute_lifetimes(COUNTER_WRITES.read(spark, data_dir))


def meter_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect when a site's meter was down long enough for live counters to expire."""
    return history.find_outages(COUNTER_WRITES.read(spark, data_dir))


def compact_counter_log(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compact the write log into validity intervals, stored in `<output>/history`."""
    output = output or new_output_path(spark, "compacted")
    compacted = history.compact_history(COUNTER_WRITES.read(spark, data_dir))
    return write_and_read(compacted, f"{output}/history")


def merge_counter_writes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load a store dump into `<output>/replica` and merge an unordered change feed into it."""
    output = output or new_output_path(spark, "merged")
    replica = StoreReplica(spark, f"{output}/replica")
    replica.load(COUNTER_STORE.read(spark, data_dir))
    replica.merge(COUNTER_WRITES.read(spark, data_dir))
    return replica.documents()


def sweep_counter_store(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    at_ms: int = DUMPED_AT_MS,
) -> DataFrame:
    """Audit a store dump and write it to `<output>/store` with obsolete documents purged."""
    output = output or new_output_path(spark, "swept")
    audited = history.audit_documents(COUNTER_STORE.read(spark, data_dir), at_ms)
    audited.filter(~F.col("purged")).select(*DOCUMENT_COLUMNS).write.parquet(
        f"{output}/store"
    )
    return audited.select("doc_id", "status", "hit_count", "expires_ms", "purged")


def counter_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up counter usage as of the time of each limiter call."""
    calls = LIMIT_CHECKS.read(spark, data_dir)
    return lookups.look_up_counters(calls, COUNTER_WRITES.read(spark, data_dir))


def stale_view_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find calls that read a stale total because other sites' writes had not yet arrived."""
    calls = LIMIT_CHECKS.read(spark, data_dir)
    return lookups.find_stale_reads(calls, COUNTER_WRITES.read(spark, data_dir))


def limit_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or deny each call based on all sites' counters and the client's rate limits."""
    tables = (LIMIT_CHECKS, COUNTER_WRITES, API_ACCOUNTS, RATE_LIMITS)
    return lookups.compute_limit_decisions(
        *(table.read(spark, data_dir) for table in tables)
    )
