"""Capacity reports: meter load by key and group, and the resulting write load on the store."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hitmeter.functions.ticks import floor_div
from hitmeter.functions.wire import extract_encoded_group
from hitmeter.operators.admission import is_stale
from hitmeter.operators.windows import (
    KEY_COLUMNS,
    compute_count_intervals,
    compute_sliding_sum,
    partition_batches_by_span,
    compute_tick_counts,
)
from hitmeter.settings import (
    DEFAULT_SLIDE_MS,
    DEFAULT_SETTINGS,
    MeterSettings,
    Windowing,
)

CANDIDATE_WINDOWS_MS = (2_000, 10_000, 30_000, 60_000, 600_000)


def peak_candidate() -> Column:
    """Build a struct of `count` and `earliness` (negated tick) whose max is the earliest peak."""
    return F.struct(
        F.col("hit_count").alias("count"), (-F.col("tick_ms")).alias("earliness")
    )


def peak_usage(
    requests: DataFrame, settings: MeterSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each key's peak count, earliest peak tick, number of active ticks and total hits."""
    # Windows ending on multiples of their length are tumbling windows, so each hit counts once.
    is_tumbling_window = F.col("tick_ms") % settings.window_ms == 0
    peak = F.max(peak_candidate())
    return (
        compute_sliding_sum(requests, settings)
        .groupBy(*KEY_COLUMNS)
        .agg(
            peak["count"].alias("peak_count"),
            (-peak["earliness"]).alias("peak_tick_ms"),
            F.count("*").alias("busy_ticks"),
            F.sum(F.when(is_tumbling_window, F.col("hit_count"))).alias("total_hits"),
        )
    )


def top_keys(
    requests: DataFrame, settings: Windowing = DEFAULT_SETTINGS, top_n: int = 10
) -> DataFrame:
    """Return the `top_n` keys by hit count per tick, with their share of its positive counts.

    Ties go to the smaller key. Each task shuffles only its local top keys and partial sum per
    tick, so no single partition has to hold all of a tick's keys.
    """
    counts = compute_sliding_sum(requests, settings).filter(F.col("hit_count") > 0)
    rank_window = Window.partitionBy("tick_ms").orderBy(
        F.desc("hit_count"), "tracking_key"
    )
    top_counts = counts.withColumn("place", F.row_number().over(rank_window)).filter(
        F.col("place") <= top_n
    )
    tick_totals = counts.groupBy("tick_ms").agg(F.sum("hit_count").alias("load"))
    share = F.col("hit_count") / F.col("load")
    return top_counts.join(tick_totals, "tick_ms").select(
        "tick_ms", "place", "tracking_key", "hit_count", share.alias("load_share")
    )


def counts_by_group(
    requests: DataFrame, settings: Windowing = DEFAULT_SETTINGS
) -> DataFrame:
    """Return `encoded_group`, `tick_ms` and `hit_count` for each active key that has a group."""
    requests_with_group = requests.withColumn(
        "encoded_group", extract_encoded_group(F.col("tracking_key"))
    )
    counts = compute_sliding_sum(
        requests_with_group.dropna(subset="encoded_group"),
        settings,
        (*KEY_COLUMNS, "encoded_group"),
    )
    return counts.drop(*KEY_COLUMNS)


def group_usage(
    requests: DataFrame, settings: Windowing = DEFAULT_SETTINGS
) -> DataFrame:
    """Return total hits, number of active keys and maximum per-key count by group and tick."""
    return (
        counts_by_group(requests, settings)
        .groupBy("encoded_group", "tick_ms")
        .agg(
            F.sum("hit_count").alias("hit_count"),
            F.count("*").alias("busy_keys"),
            F.max("hit_count").alias("top_count"),
        )
    )


def store_write_load(
    requests: DataFrame, settings: Windowing = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the meter's writes per tick, classified by their effect on the stored count."""
    current = F.col("hit_count")
    previous = F.col("previous_hit_count")
    write_conditions = {
        "inserts": (previous == 0) & (current != 0),
        "updates": (previous != 0) & (current != 0) & (current != previous),
        "renewals": (current != 0) & (current == previous),
        "removals": (previous != 0) & (current == 0),
        "idle_deletes": (previous == 0) & (current == 0),
    }
    return (
        compute_tick_counts(requests, settings, tail_ms=settings.zero_tail_ms)
        .groupBy("tick_ms")
        .agg(
            *(
                F.count_if(condition).alias(write_type)
                for write_type, condition in write_conditions.items()
            )
        )
    )


def compare_windows(
    requests: DataFrame,
    windows_ms: Sequence[int] = CANDIDATE_WINDOWS_MS,
    slide_ms: int = DEFAULT_SLIDE_MS,
) -> DataFrame:
    """Compare accepted requests, stale requests, store writes and peak count by window length.

    `requests` must be valid requests, including stale ones, in batches of `slide_ms`. They are
    pre-aggregated by batch and shuffled once for all windows. Writes are counted from intervals
    without exploding them into ticks.
    """
    candidates = [
        MeterSettings(window_ms, slide_ms) for window_ms in sorted(set(windows_ms))
    ]
    hits_cols = {settings: f"hits_{settings.window_ms}" for settings in candidates}
    longest_window = candidates[-1]

    def build_metrics_struct(settings: MeterSettings, **metrics: Column) -> Column:
        window_ms = F.lit(settings.window_ms).cast("bigint").alias("window_ms")
        return F.struct(
            window_ms, *(metric.alias(name) for name, metric in metrics.items())
        )

    def count_accepted_and_stale(settings: MeterSettings) -> Column:
        stale = is_stale(settings)
        return build_metrics_struct(
            settings, accepted=F.count_if(~stale), stale=F.count_if(stale)
        )

    def sum_accepted_hits(settings: MeterSettings) -> Column:
        return F.sum(F.when(~is_stale(settings), F.col("hits"))).alias(
            hits_cols[settings]
        )

    accepted_requests = requests.filter(~is_stale(longest_window))
    batch_totals = accepted_requests.groupBy(*KEY_COLUMNS, "batch_ms").agg(
        *map(sum_accepted_hits, candidates)
    )
    hits_by_window = F.inline(
        F.array(
            *(
                build_metrics_struct(settings, hits=F.col(hits_cols[settings]))
                for settings in candidates
            )
        )
    )
    batches = (
        partition_batches_by_span(
            batch_totals, KEY_COLUMNS, longest_window.due_ms, slide_ms
        )
        .select(*KEY_COLUMNS, "batch_ms", "span_ms", hits_by_window)
        .filter(F.col("hits").isNotNull())
    )
    windowing = Windowing(F.col("window_ms"), slide_ms)
    key_cols = (*KEY_COLUMNS, "window_ms")
    num_ticks = floor_div(F.col("to_ms") - F.col("from_ms"), slide_ms)
    is_nonzero = F.col("hit_count") != 0
    write_stats = (
        compute_count_intervals(
            batches,
            windowing,
            key_cols,
            windowing.zero_tail_ms,
            spread_reach_ms=longest_window.due_ms,
        )
        .groupBy("window_ms")
        .agg(
            F.sum(F.when(is_nonzero, num_ticks)).alias("upserts"),
            F.sum(F.when(~is_nonzero, num_ticks)).alias("deletes"),
            F.max("hit_count").alias("peak_count"),
        )
    )
    request_counts = requests.agg(
        F.array(*map(count_accepted_and_stale, candidates)).alias("outcomes")
    )
    admission_stats = request_counts.select(F.inline("outcomes"))
    return admission_stats.join(write_stats, "window_ms", "left").fillna(
        0, ["upserts", "deletes"]
    )
