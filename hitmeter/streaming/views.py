"""Materialized views maintained by streaming queries, with corrections for late data."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hitmeter.functions.documents import parse_count, extract_tracking_key, extract_site
from hitmeter.functions.ticks import MINUTE_MS, SECOND_MS, next_tick
from hitmeter.operators.admission import parse_requests
from hitmeter.operators.history import expires_ms
from hitmeter.settings import StreamSettings
from hitmeter.sources.versioned import VersionedTable
from hitmeter.streaming.clock import (
    with_watermarked_clock,
    tumbling_window,
    window_end,
    window_start,
)
from hitmeter.streaming.lateness import MonitoredInput, start_with_late_capture
from hitmeter.streaming.running import (
    append_to_table,
    cached,
    start_foreach_nonempty_batch,
    handle_if_any,
)


class MinuteUsage:
    """Usage per tracking key in one-minute event-time windows.

    A message is valid if its event time is at most `max_late_ms` before its arrival time and at
    most `max_early_ms` after it. Other messages go to a side output before they can advance the
    watermark, so clock skew never makes another message late. A valid message delivered after its
    window has closed goes to the late-data side output.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        max_late_ms: int = MINUTE_MS,
        max_early_ms: int = 10 * SECOND_MS,
    ) -> None:
        self._table = VersionedTable(
            spark,
            f"{path}/minutes",
            "tracking_key STRING, minute_ms BIGINT, messages BIGINT, hits BIGINT, "
            "late_messages BIGINT",
            key=["tracking_key", "minute_ms"],
        )
        self._max_late_ms = max_late_ms
        self._max_early_ms = max_early_ms
        self.set_aside_path = f"{path}/set_aside"

    def start(
        self, messages: DataFrame, stream: StreamSettings
    ) -> list[StreamingQuery]:
        """Start upserting the totals for the windows updated by each micro-batch."""
        event_ms = F.col("event_ms")
        arrival_ms = F.col("arrival_ms")
        reject_reason = F.when(
            event_ms < arrival_ms - self._max_late_ms, "too_late"
        ).when(event_ms > arrival_ms + self._max_early_ms, "future_dated")
        requests_df = (
            parse_requests(messages)
            .filter(F.col("error").isNull())
            .drop("error")
            .withColumn("reason", reject_reason)
        )
        valid_df = requests_df.filter(F.col("reason").isNull()).drop("reason")
        totals_df = (
            with_watermarked_clock(
                valid_df, stream, "event_ms", self._max_late_ms + self._max_early_ms
            )
            .select(
                "tracking_key", "hits", "arrival_ms", tumbling_window(stream, MINUTE_MS)
            )
            .groupBy("tracking_key", "window")
            .agg(
                F.count("*").alias("messages"),
                F.sum("hits").alias("hits"),
                F.count_if(arrival_ms >= window_end(stream)).alias("late_messages"),
            )
            .withColumn("minute_ms", window_start(stream))
        )
        rejected_df = requests_df.filter(F.col("reason").isNotNull())
        monitored_input = MonitoredInput.messages(
            valid_df, next_tick(event_ms, MINUTE_MS)
        )
        upsert = partial(handle_if_any, handle=self._table.upsert)
        return [
            start_with_late_capture(
                totals_df, [monitored_input], upsert, stream, "minutes", mode="update"
            ),
            append_to_table(rejected_df, self.set_aside_path, stream, "set_aside"),
        ]

    def read(self) -> DataFrame:
        """Return the current totals. `late_messages` counts arrivals after the window ended."""
        return self._table.read()


class CrossSiteView:
    """Usage per tracking key across all sites, as of the latest tick in the store's change feed.

    Streaming state holds each document's latest write, including deletes, so a late upsert cannot
    restore a deleted document. A separate table holds only the active counters, to track their
    expiry. Micro-batches do no I/O for documents that expired or were deleted long ago.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._alive = VersionedTable(
            spark,
            f"{path}/alive",
            "tracking_key STRING, site STRING, hit_count BIGINT, expires_ms BIGINT, "
            "sites_seen BIGINT, last_tick_ms BIGINT",
            grace=1,
        )
        self._totals = VersionedTable(
            spark,
            f"{path}/totals",
            "tracking_key STRING, sites_seen BIGINT, sites_alive BIGINT, total_count BIGINT, "
            "last_tick_ms BIGINT",
            key=["tracking_key"],
        )

    def start(self, writes: DataFrame, stream: StreamSettings) -> list[StreamingQuery]:
        """Start consuming a stream of writes, which may arrive out of order."""
        doc_id = F.col("doc_id")
        write_struct = F.struct(
            "tick_ms",
            "write_id",
            F.zeroifnull(parse_count(F.col("body"))).alias("hit_count"),
            expires_ms().alias("expires_ms"),
        )
        # Each write updates two state rows: its document's and its key's, which has a null site.
        changes_df = (
            writes.withColumn(
                "tracking_key",
                F.when(doc_id.contains(":"), extract_tracking_key(doc_id)),
            )
            .withColumn("own_site", F.when(doc_id.contains(":"), extract_site(doc_id)))
            .withColumn("site", F.explode(F.array("own_site", F.lit(None))))
            .groupBy("tracking_key", "site")
            .agg(
                F.max(write_struct).alias("last"),
                F.collect_set("own_site").alias("sites"),
            )
            .select(
                "tracking_key",
                "site",
                "last.hit_count",
                "last.expires_ms",
                F.size("sites").cast("bigint").alias("sites_seen"),
                F.col("last.tick_ms").alias("last_tick_ms"),
            )
        )
        batch_aggs = [F.max("last_tick_ms")]
        return [
            start_foreach_nonempty_batch(
                changes_df, self._update, stream, "view", "update", figures=batch_aggs
            )
        ]

    def read(self) -> DataFrame:
        """Return one row for every key that was ever written or deleted."""
        return self._totals.read()

    def _update(self, changes_df: DataFrame, batch_id: int, latest_ms: int) -> None:
        """Recompute the totals for keys with new writes or newly expired counters."""
        if self._alive.has_step(batch_id):
            return
        previous_ms = self._alive.note()
        now_ms = latest_ms if previous_ms is None else max(latest_ms, previous_ms)
        # Each window partition has at most two rows per site.
        key_window = Window.partitionBy("tracking_key")
        has_new_write = F.max("written").over(
            Window.partitionBy("tracking_key", "site")
        )
        counters_df = (
            changes_df.dropna(subset="tracking_key")
            .withColumn("written", F.lit(True))
            .unionByName(self._alive.read().withColumn("written", F.lit(False)))
            .withColumns(
                {
                    name: F.max(name).over(key_window)
                    for name in ("sites_seen", "last_tick_ms")
                }
            )
            .withColumn("is_newest", F.col("written") == has_new_write)
            .filter(F.col("is_newest") & F.isnotnull("site"))
            .withColumn("alive", (F.col("expires_ms") > now_ms).eqNullSafe(True))
        )
        with cached(counters_df):
            totals_df = counters_df.groupBy(
                "tracking_key", "sites_seen", "last_tick_ms"
            ).agg(
                F.count_if("alive").alias("sites_alive"),
                F.sum(F.when(F.col("alive"), F.col("hit_count")).otherwise(0)).alias(
                    "total_count"
                ),
                F.bool_or(F.col("written") | ~F.col("alive")).alias("affected"),
            )
            self._totals.upsert(totals_df.filter("affected"))
            self._alive.replace(counters_df.filter("alive"), batch_id, note=now_ms)
