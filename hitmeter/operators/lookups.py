"""Point-in-time lookups of counter values for rate limiter calls."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitmeter.functions import wire
from hitmeter.functions.documents import extract_tracking_key
from hitmeter.functions.ticks import MINUTE_MS, floor_to
from hitmeter.operators.history import (
    get_latest_writes,
    get_live_periods,
    with_counter_fields,
)
from hitmeter.operators.limits import join_limits
from hitmeter.operators.messages import explode_tracking_keys, explode_asks
from hitmeter.operators.ordered import explode_ticks, with_following_min
from hitmeter.scratch import materialize_with_metrics
from hitmeter.settings import DEFAULT_SLIDE_MS

# Roughly the counter update interval, so each call joins to about one period per site.
SLOT_MS = DEFAULT_SLIDE_MS
LOOKUP_COLUMNS = ("check_id", "check_ms", "request_group", "tracking_key")


def look_up_counters(calls: DataFrame, writes: DataFrame) -> DataFrame:
    """Return the count (`sites`), total hits and max age of live counters per call and group."""
    return (
        _Lookups.of(calls)
        .with_live_counters(writes)
        .groupBy("check_id", "request_group")
        .agg(
            F.count("doc_id").alias("sites"),
            F.zeroifnull(F.sum("hit_count")).alias("used_hits"),
            F.max(F.col("check_ms") - F.col("from_ms")).alias("oldest_age_ms"),
        )
    )


def find_stale_reads(calls: DataFrame, writes: DataFrame) -> DataFrame:
    """Return the lookups that read an incorrect total because writes were still in flight.

    A write is valid from its tick until the tick of any later write. It is visible from the time
    it is received until any later write is received, so it may never become visible.
    """
    lookups = _Lookups.of(calls)
    visible_ms = F.greatest("tick_ms", "received_ms")
    relevant_writes = lookups.relevant(writes).withColumn("visible_ms", visible_ms)
    with_end_times = with_following_min(
        get_latest_writes(relevant_writes, ["doc_id", "tick_ms", "visible_ms"]),
        keys=["doc_id"],
        order=["tick_ms", "write_id"],
        block_size=MINUTE_MS,
        minimums={"replaced_ms": "tick_ms", "hidden_ms": "visible_ms"},
    )
    true_to_ms, seen_to_ms = (
        F.least("expires_ms", end) for end in ("replaced_ms", "hidden_ms")
    )
    is_ever_visible = F.col("visible_ms") < seen_to_ms
    # One period covers both the valid and visible intervals, so both totals need only one join.
    periods = with_counter_fields(
        with_end_times.dropna(subset="expires_ms")
    ).withColumns(
        {
            "from_ms": F.col("tick_ms"),
            "to_ms": F.when(is_ever_visible, seen_to_ms).otherwise(true_to_ms),
            "true_to_ms": true_to_ms,
            "seen_to_ms": seen_to_ms,
        }
    )

    def sum_hits_within(from_col: str, to_col: str) -> Column:
        return F.sum(
            F.when(_called_within(from_col, to_col), F.col("hit_count")).otherwise(0)
        )

    return (
        lookups.with_periods(periods, "inner")
        .groupBy("check_id", "request_group")
        .agg(
            sum_hits_within("tick_ms", "true_to_ms").alias("true_hits"),
            sum_hits_within("visible_ms", "seen_to_ms").alias("seen_hits"),
        )
        .filter(F.col("true_hits") != F.col("seen_hits"))
    )


def compute_limit_decisions(
    calls: DataFrame, writes: DataFrame, accounts: DataFrame, limits: DataFrame
) -> DataFrame:
    """Allow each call unless its hits would exceed the client's limit for any of its groups.

    For a denied call, `worst_group` is the group with the highest `excess_hits`.
    """
    requested_hits = (
        explode_asks(calls)
        .filter(F.col("error").isNull())
        .groupBy("check_id", "check_ms", "client", "request_group")
        .agg(F.sum("hits").alias("asked"))
    )
    with_limits = join_limits(requested_hits, accounts, limits).withColumn(
        "tracking_key", wire.tracking_key("request_group", "client")
    )
    excess = F.zeroifnull(F.sum("hit_count")) + F.col("asked") - F.col("window_hits")
    excess_sort_key = F.struct(-F.col("excess"), "request_group")
    denials = (
        _Lookups(with_limits.select(*LOOKUP_COLUMNS, "asked", "window_hits"))
        .with_live_counters(writes)
        .groupBy("check_id", "request_group", "asked", "window_hits")
        .agg(excess.alias("excess"))
        .filter(F.col("excess") > 0)
        .groupBy("check_id")
        .agg(
            F.count("*").alias("groups_over"),
            F.min(excess_sort_key)["request_group"].alias("worst_group"),
            F.max("excess").alias("excess_hits"),
        )
    )
    return (
        calls.select("check_id")
        .distinct()
        .join(denials, "check_id", "left")
        .select(
            "check_id",
            F.isnull("groups_over").alias("allowed"),
            F.zeroifnull("groups_over").alias("groups_over"),
            "worst_group",
            "excess_hits",
        )
    )


class _Lookups:
    """Rows with `tracking_key` and `check_ms`, materialized so calls are exploded only once."""

    def __init__(self, rows: DataFrame) -> None:
        self._rows, time_range = materialize_with_metrics(
            rows, first=F.min("check_ms"), last=F.max("check_ms")
        )
        self._first_ms = time_range["first"] or 0
        self._last_ms = time_range["last"] or 0

    @classmethod
    def of(cls, calls: DataFrame) -> _Lookups:
        """Build one lookup per call and tracking key."""
        return cls(
            explode_tracking_keys(calls)
            .dropna(subset="tracking_key")
            .select(*LOOKUP_COLUMNS)
            .distinct()
        )

    def relevant(self, writes: DataFrame) -> DataFrame:
        """Filter writes to the lookup keys, up to and including the last lookup time."""
        keys = self._rows.select("tracking_key").distinct()
        writes_in_range = writes.filter(F.col("tick_ms") <= self._last_ms)
        return writes_in_range.join(
            keys, extract_tracking_key(F.col("doc_id")) == F.col("tracking_key"), "semi"
        )

    def with_live_counters(self, writes: DataFrame) -> DataFrame:
        """Left join each lookup to the counters for its key that were live at `check_ms`."""
        return self.with_periods(
            with_counter_fields(get_live_periods(self.relevant(writes))), "left"
        )

    def with_periods(self, periods: DataFrame, how: str) -> DataFrame:
        """Join each lookup to the periods for its key that contain its `check_ms`.

        Joining on key and time slot spreads a hot key across the cluster and avoids comparing a
        lookup with its key's full history. Slots are generated only between the first and last
        lookup times.
        """
        from_ms = floor_to(F.greatest("from_ms", F.lit(self._first_ms)), SLOT_MS)
        to_ms = F.least("to_ms", F.lit(self._last_ms + 1))
        period_slots = explode_ticks(periods, SLOT_MS, "slot_ms", (from_ms, to_ms))
        join_condition = [
            F.col("tracking_key") == F.col("key"),
            floor_to("check_ms", SLOT_MS) == F.col("slot_ms"),
            _called_within("from_ms", "to_ms"),
        ]
        # Force a sort-merge join: Spark's size estimate ignores the explode, so it would broadcast.
        right_df = period_slots.withColumnRenamed("tracking_key", "key").hint("merge")
        return self._rows.join(right_df, join_condition, how)


def _called_within(from_col: str, to_col: str) -> Column:
    return (F.col(from_col) <= F.col("check_ms")) & (F.col("check_ms") < F.col(to_col))
