"""Reconstruct the counter store's history from its write feed.

A document's state at any time is its write with the greatest `(tick_ms, write_id)` so far. It is
live if that write is an unexpired upsert; it never falls back to an earlier write.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitmeter.functions.documents import (
    DELETE,
    UPSERT,
    parse_count,
    expiry_time_ms,
    extract_tracking_key,
    extract_site,
)
from hitmeter.operators.ordered import (
    BLOCK_MS,
    explode_ticks,
    merge_intervals,
    with_lead,
)
from hitmeter.settings import DEFAULT_SLIDE_MS

WRITE_FIELDS = ("tick_ms", "write_id", "op", "body", "ttl_s")
PURGED_STATUSES = ("expired", "zero")


def changes_to_writes(changes: DataFrame) -> DataFrame:
    """Convert a meter's change log to a write feed, which has no ties or delivery delay."""
    return changes.withColumns(
        {"write_id": F.col("tick_ms"), "received_ms": F.col("tick_ms")}
    )


def expires_ms() -> Column:
    """Return a write's expiry time, or null unless it is an upsert with a positive TTL."""
    is_upsert_with_ttl = (F.col("op") == UPSERT) & (F.col("ttl_s") > 0)
    return F.when(is_upsert_with_ttl, expiry_time_ms(F.col("tick_ms"), F.col("ttl_s")))


def get_latest_writes(
    writes: DataFrame, keys: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the latest write per `keys` group, with `expires_ms` (null if it is never live)."""
    fields = F.struct(*(name for name in WRITE_FIELDS if name not in keys))
    return (
        writes.groupBy(*keys)
        .agg(F.max(fields).alias("last"))
        .select(*keys, "last.*")
        .withColumn("expires_ms", expires_ms())
    )


def with_counter_fields(documents: DataFrame) -> DataFrame:
    """Filter to counter documents and add `tracking_key`, `site` and `hit_count`.

    Documents whose id has no colon are not counters. A malformed body counts as 0.
    """
    doc_id = F.col("doc_id")
    return documents.filter(doc_id.contains(":")).withColumns(
        {
            "tracking_key": extract_tracking_key(doc_id),
            "site": extract_site(doc_id),
            "hit_count": F.zeroifnull(parse_count(F.col("body"))),
        }
    )


def get_live_periods(writes: DataFrame) -> DataFrame:
    """Return each upsert's validity period, with `by_delete` set if a delete ended it."""
    latest_writes = get_latest_writes(writes, ["doc_id", "tick_ms"])
    to_ms = F.least("expires_ms", "next_tick_ms")
    ended_by_delete = (F.col("next_tick_ms") == to_ms) & (F.col("next_op") == DELETE)
    return (
        with_lead(latest_writes, ["doc_id"], "tick_ms", BLOCK_MS, ["op"])
        .filter(F.col("expires_ms").isNotNull())
        .select(
            "doc_id",
            F.col("tick_ms").alias("from_ms"),
            to_ms.alias("to_ms"),
            "body",
            "expires_ms",
            ended_by_delete.eqNullSafe(True).alias("by_delete"),
        )
    )


def get_documents_as_of(writes: DataFrame, as_of_ms: int) -> DataFrame:
    """Return the documents that are live at `as_of_ms`."""
    return (
        get_latest_writes(writes.filter(F.col("tick_ms") <= as_of_ms))
        .filter(F.col("expires_ms") > as_of_ms)
        .select("doc_id", "body", F.col("tick_ms").alias("written_ms"), "expires_ms")
    )


def build_snapshots(writes: DataFrame, interval_ms: int = 10_000) -> DataFrame:
    """Snapshot the live documents at each multiple of `interval_ms`, recorded in `as_of_ms`."""
    return explode_ticks(get_live_periods(writes), interval_ms, "as_of_ms").select(
        "as_of_ms", "doc_id", "body", F.col("from_ms").alias("written_ms"), "expires_ms"
    )


def cross_site_totals(
    writes: DataFrame, interval_ms: int = DEFAULT_SLIDE_MS
) -> DataFrame:
    """Sum each key's live counters across sites at each multiple of `interval_ms`.

    `top_site` has the highest count; ties are broken by ascending site name.
    """
    site_sort_key = F.struct(F.bitwise_not("hit_count"), "site")
    return (
        explode_ticks(
            with_counter_fields(get_live_periods(writes)), interval_ms, "as_of_ms"
        )
        .groupBy("tracking_key", "as_of_ms")
        .agg(
            F.count("*").alias("sites"),
            F.sum("hit_count").alias("total_count"),
            F.min(site_sort_key)["site"].alias("top_site"),
        )
    )


def compact_history(writes: DataFrame) -> DataFrame:
    """Merge each document's contiguous periods with the same body and count their `writes`."""
    periods = get_live_periods(writes).withColumn("writes", F.lit(1))
    return merge_intervals(periods, ["doc_id", "body"], {"writes": F.sum}).select(
        "doc_id",
        F.col("from_ms").alias("valid_from_ms"),
        F.col("to_ms").alias("valid_to_ms"),
        "body",
        "writes",
    )


def compute_lifetimes(writes: DataFrame) -> DataFrame:
    """Return each continuous document lifetime and whether it ended by `delete` or `expiry`."""
    periods = get_live_periods(writes).withColumns(
        {"upserts": F.lit(1), "peak_count": parse_count(F.col("body"))}
    )
    aggregations = {"upserts": F.sum, "peak_count": F.max, "by_delete": F.max}
    return merge_intervals(periods, ["doc_id"], aggregations).select(
        "doc_id",
        F.col("from_ms").alias("born_ms"),
        F.col("to_ms").alias("ended_ms"),
        "upserts",
        "peak_count",
        F.when(F.col("by_delete"), "delete").otherwise("expiry").alias("ended_by"),
    )


def find_outages(writes: DataFrame) -> DataFrame:
    """Find gaps between a site's ticks during which documents from the preceding tick expired."""
    tick_keys = ["site", "tick_ms"]
    expiries = (
        with_counter_fields(get_latest_writes(writes, ["doc_id", "tick_ms"]))
        .groupBy(*tick_keys, "expires_ms")
        .agg(F.count("*").alias("documents"), F.sum("hit_count").alias("hits"))
    )
    ticks = with_counter_fields(writes).select(*tick_keys).distinct()
    next_ticks = with_lead(ticks, ["site"], "tick_ms", BLOCK_MS).select(
        *tick_keys, F.col("next_tick_ms").alias("resumed_ms")
    )
    return (
        expiries.join(next_ticks, tick_keys)
        .filter(F.col("expires_ms") < F.col("resumed_ms"))
        .groupBy("site", F.col("tick_ms").alias("last_tick_ms"), "resumed_ms")
        .agg(
            F.sum("documents").alias("lapsed_documents"),
            F.sum("hits").alias("lapsed_hits"),
        )
    )


def audit_documents(documents: DataFrame, as_of_ms: int) -> DataFrame:
    """Add a `status` and a `purged` flag to each document in a store dump.

    Only documents known to be obsolete are flagged for purging. Foreign, malformed, non-expiring
    and future-dated documents are reported and retained.
    """
    expires_ms = F.when(
        F.col("ttl_s") > 0, expiry_time_ms(F.col("written_ms"), F.col("ttl_s"))
    )
    status = (
        F.when(~F.col("doc_id").contains(":"), "foreign")
        .when(F.col("expires_ms") <= as_of_ms, "expired")
        .when(F.col("hit_count").isNull(), "bad_body")
        .when(F.col("hit_count") == 0, "zero")
        .when(F.col("expires_ms").isNull(), "no_expiry")
        .when(F.col("written_ms") > as_of_ms, "future")
        .otherwise("live")
    )
    return (
        documents.withColumns(
            {"hit_count": parse_count(F.col("body")), "expires_ms": expires_ms}
        )
        .withColumn("status", status)
        .withColumn("purged", F.col("status").isin(*PURGED_STATUSES))
    )
