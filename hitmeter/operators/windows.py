"""Sliding-window sums over request DataFrames.

A request in batch `b` is counted at ticks `b <= T < b + window`. There are two aggregation
strategies, and both pre-aggregate hot keys within each task before the shuffle:

* `compute_block_counts` aggregates a block of ticks in a single row. It needs one shuffle and
  no sort, and supports streaming, but its cost grows with the number of ticks per window.
* `compute_count_intervals` updates a count only when a batch enters or leaves the window. It
  requires a sort, but its cost is independent of the window size.

`compute_tick_counts` selects the strategy based on the window size.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from types import MappingProxyType

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hitmeter.functions.ticks import floor_to
from hitmeter.operators.ordered import explode_ticks
from hitmeter.settings import DEFAULT_SETTINGS, Windowing

KEY_COLUMNS = ("tracking_key",)
HIT_COUNT = MappingProxyType({"hit_count": "hits"})

TICKS_PER_BLOCK = 30
# Spans are sized so that at most a quarter of the rows are replicated into a second span.
MIN_STEPS_PER_SPAN = 2_048
SPAN_TO_REACH_RATIO = 4


def partition_by_time_span(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    reach_ms: int | Column,
    step_ms: int | Column,
    num_partitions: int | None = None,
) -> DataFrame:
    """Repartition by key and time span so that no task processes a key's entire history.

    Each row is replicated into every span that overlaps `[time_col, time_col + reach_ms]`, so
    spans can be evaluated independently. The output columns `span_ms` and `span_end_ms` hold
    the span bounds. Timestamps and `reach_ms` must be multiples of `step_ms`. If
    `num_partitions` is omitted, Spark coalesces partitions based on shuffle size.
    """
    span_length_ms = _span_length_ms(reach_ms, step_ms)
    spans = F.sequence(
        floor_to(time_col, span_length_ms), F.col(time_col) + reach_ms, span_length_ms
    )
    partition_args = [num_partitions] if num_partitions else []
    return (
        df.withColumn("span_ms", F.explode(spans))
        .repartition(*partition_args, *keys, "span_ms")
        .withColumn("span_end_ms", F.col("span_ms") + span_length_ms)
    )


def partition_batches_by_span(
    batches: DataFrame,
    keys: Sequence[str],
    reach_ms: int | Column,
    slide_ms: int | Column,
) -> DataFrame:
    """Partition batches (one row per key and `batch_ms`) by span for `compute_count_intervals`."""
    # Rows are exploded after this shuffle, so coalescing by shuffle size would overload tasks.
    num_partitions = int(batches.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return partition_by_time_span(
        batches, keys, "batch_ms", reach_ms, slide_ms, num_partitions
    )


def compute_count_intervals(
    requests: DataFrame,
    settings: Windowing = DEFAULT_SETTINGS,
    keys: Sequence[str] = KEY_COLUMNS,
    tail_ms: int | Column = 0,
    counts: Mapping[str, str] = HIT_COUNT,
    spread_reach_ms: int | None = None,
) -> DataFrame:
    """Compute each key's window sums as tick intervals over which the sums are constant.

    Args:
        requests: Rows with `keys`, `batch_ms` and the columns to sum.
        tail_ms: How long to keep emitting zero sums after a key's window becomes empty.
        counts: Mapping from output column name to the input column to sum.
        spread_reach_ms: The `reach_ms` passed to `partition_batches_by_span`, if `requests` is
            already partitioned. It may exceed the window plus its tail, so that several windows
            can share a shuffle.

    Returns:
        `keys`, `from_ms`, `to_ms` (exclusive), each sum, and a `previous_<name>` column with
        that sum's value one tick before the interval. Adjacent intervals may have equal sums.

    Requests are pre-aggregated by key and batch before the first shuffle, then processed by
    key and time span. Group size is therefore bounded by the ticks per span, even for hot keys.
    """
    reach_ms = settings.window_ms + tail_ms
    if spread_reach_ms is None:
        sum_exprs = (F.sum(column).alias(name) for name, column in counts.items())
        batches = requests.groupBy(*keys, "batch_ms").agg(*sum_exprs)
        partitioned = partition_batches_by_span(
            batches, keys, reach_ms, settings.slide_ms
        )
    else:
        in_range = requests.filter(F.col("batch_ms") + reach_ms >= F.col("span_ms"))
        partitioned = in_range.withColumns(
            {name: F.col(column) for name, column in counts.items()}
        )

    def build_delta(at_ms: Column, sign: int) -> Column:
        signed_counts = ((F.col(name) * sign).alias(name) for name in counts)
        return F.struct(
            at_ms.alias("at_ms"), F.lit(sign).alias("batches"), *signed_counts
        )

    entry_delta = build_delta(F.col("batch_ms"), 1)
    exit_delta = build_delta(F.col("batch_ms") + settings.window_ms, -1)
    deltas = partitioned.select(
        *keys, "span_ms", F.inline(F.array(entry_delta, exit_delta))
    )

    # When one batch exits as another enters, the first of the two rows yields an empty interval.
    window_spec = Window.partitionBy(*keys, "span_ms").orderBy("at_ms")
    cumulative_window = window_spec.rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    preceding_window = window_spec.rangeBetween(Window.unboundedPreceding, -1)
    running_totals = deltas.select(
        *keys,
        "span_ms",
        "at_ms",
        F.lead("at_ms").over(window_spec).alias("next_ms"),
        *(
            F.sum(name).over(cumulative_window).alias(name)
            for name in ("batches", *counts)
        ),
        *(
            F.sum(name).over(preceding_window).alias(f"previous_{name}")
            for name in counts
        ),
    )

    def get_previous_sum(name: str) -> Column:
        precedes_span = F.col("at_ms") < F.col("span_ms")
        value = F.when(precedes_span, F.col(name)).otherwise(
            F.zeroifnull(f"previous_{name}")
        )
        return value.alias(f"previous_{name}")

    tail_end = F.when(F.col("batches") == 0, F.col("at_ms") + tail_ms)
    # Compute the span end after the sort to keep the sorted rows narrow.
    span_end = F.col("span_ms") + _span_length_ms(
        spread_reach_ms or reach_ms, settings.slide_ms
    )
    return running_totals.select(
        *keys,
        F.greatest("at_ms", "span_ms").alias("from_ms"),
        F.least("next_ms", tail_end, span_end).alias("to_ms"),
        *counts,
        *map(get_previous_sum, counts),
    ).filter(F.col("from_ms") < F.col("to_ms"))


def compute_block_counts(
    requests: DataFrame,
    settings: Windowing,
    keys: Sequence[str],
    tail_ms: int,
    first_tick_ms: Column,
    num_ticks: int = TICKS_PER_BLOCK,
) -> DataFrame:
    """Compute per-tick counts from requests already replicated into each block they affect.

    The output matches `compute_tick_counts`. `keys` must include the block column, and
    `first_tick_ms` must be derived from it.
    """

    def build_sum_sql(tick_index: int) -> str:
        """Build one tick's sum, null if no request covers it. Index 0 precedes the block."""
        min_age_ms = (1 - tick_index) * settings.slide_ms
        max_age_ms = min_age_ms + settings.window_ms - 1
        return (
            f"sum(CASE WHEN age_ms BETWEEN {min_age_ms} AND {max_age_ms + tail_ms} "
            f"THEN if(age_ms <= {max_age_ms}, hits, 0) END)"
        )

    tick_index = F.col("place")
    return (
        requests.withColumn("age_ms", first_tick_ms - F.col("batch_ms"))
        .groupBy(*keys)
        .agg(
            F.expr(
                f"array({', '.join(map(build_sum_sql, range(num_ticks + 1)))})"
            ).alias("sums")
        )
        .select("*", F.posexplode("sums").alias("place", "hit_count"))
        .filter((tick_index > 0) & F.isnotnull("hit_count"))
        .select(
            *keys,
            (first_tick_ms + (tick_index - 1).cast("bigint") * settings.slide_ms).alias(
                "tick_ms"
            ),
            "hit_count",
            F.zeroifnull(F.get("sums", tick_index - 1)).alias("previous_hit_count"),
        )
    )


def compute_tick_counts(
    requests: DataFrame,
    settings: Windowing = DEFAULT_SETTINGS,
    keys: Sequence[str] = KEY_COLUMNS,
    tail_ms: int | Column = 0,
) -> DataFrame:
    """Compute `hit_count` per key and `tick_ms` until `tail_ms` after the window becomes empty.

    If the tail is at least one slide, `previous_hit_count` is the count at the previous tick.
    """
    if _fits_in_a_block(settings, tail_ms):
        block_ms = settings.slide_ms * TICKS_PER_BLOCK
        last_ms = F.col("batch_ms") + (settings.window_ms + tail_ms - 1)
        blocks = F.sequence(floor_to("batch_ms", block_ms), last_ms, F.lit(block_ms))
        exploded = requests.withColumn("block_ms", F.explode(blocks))
        counts = compute_block_counts(
            exploded, settings, [*keys, "block_ms"], tail_ms, F.col("block_ms")
        )
        return counts.drop("block_ms")

    is_first_tick = F.col("tick_ms") == F.col("from_ms")
    previous_count = F.when(is_first_tick, F.col("previous_hit_count")).otherwise(
        F.col("hit_count")
    )
    return explode_ticks(
        compute_count_intervals(requests, settings, keys, tail_ms), settings.slide_ms
    ).select(*keys, "tick_ms", "hit_count", previous_count.alias("previous_hit_count"))


def compute_count_changes(
    requests: DataFrame,
    settings: Windowing = DEFAULT_SETTINGS,
    keys: Sequence[str] = KEY_COLUMNS,
) -> DataFrame:
    """Return each key's `hit_count` only at ticks where it differs from the previous tick."""
    if _fits_in_a_block(settings, settings.slide_ms):
        counts = compute_tick_counts(
            requests, settings, keys, tail_ms=settings.slide_ms
        )
    else:
        intervals = compute_count_intervals(
            requests, settings, keys, tail_ms=settings.slide_ms
        )
        counts = intervals.withColumnRenamed("from_ms", "tick_ms")
    has_changed = F.col("hit_count") != F.col("previous_hit_count")
    return counts.filter(has_changed).select(*keys, "tick_ms", "hit_count")


def compute_sliding_sum(
    requests: DataFrame,
    settings: Windowing = DEFAULT_SETTINGS,
    keys: Sequence[str] = KEY_COLUMNS,
) -> DataFrame:
    """Compute each key's `hit_count` at every `tick_ms` where its window is non-empty."""
    return compute_tick_counts(requests, settings, keys).drop("previous_hit_count")


def build_zero_markers(
    requests: DataFrame,
    settings: Windowing = DEFAULT_SETTINGS,
    keys: Sequence[str] = KEY_COLUMNS,
) -> DataFrame:
    """Build a marker row with zero `hits` per key and tick for two windows after each request."""
    markers = requests.withColumn("hits", F.lit(0).cast("bigint"))
    active_window = Windowing(settings.active_ms, settings.slide_ms)
    return compute_sliding_sum(markers, active_window, keys).withColumnRenamed(
        "hit_count", "hits"
    )


def union_zero_markers(
    requests: DataFrame,
    settings: Windowing = DEFAULT_SETTINGS,
    keys: Sequence[str] = KEY_COLUMNS,
) -> DataFrame:
    """Union requests with their zero markers, returning `keys`, `batch_ms` and `hits`.

    A plain sliding sum over these rows resets idle keys to zero, as required by consumers that
    apply their own windowing. `usage_counts` returns that result directly.
    """
    markers = build_zero_markers(requests, settings, keys).withColumnRenamed(
        "tick_ms", "batch_ms"
    )
    return requests.select(*keys, "batch_ms", "hits").unionByName(markers)


def usage_counts(
    requests: DataFrame,
    settings: Windowing = DEFAULT_SETTINGS,
    keys: Sequence[str] = KEY_COLUMNS,
) -> DataFrame:
    """Compute `hit_count` per key and `tick_ms`, with trailing zeros after a key becomes idle.

    A zero deletes the counter from the store. Zeros are repeated in case a delete is lost.
    """
    return compute_tick_counts(requests, settings, keys, settings.zero_tail_ms).drop(
        "previous_hit_count"
    )


def _span_length_ms(reach_ms: int | Column, step_ms: int | Column) -> Column:
    min_length_ms = F.lit(step_ms * MIN_STEPS_PER_SPAN)
    return F.greatest(min_length_ms, F.lit(reach_ms * SPAN_TO_REACH_RATIO)).cast(
        "bigint"
    )


def _fits_in_a_block(settings: Windowing, tail_ms: int | Column) -> bool:
    """Return whether the window and tail fit in one block, so a request affects at most two.

    Returns False for per-row windows, whose size is unknown at planning time.
    """
    slack_ms = settings.slide_ms * TICKS_PER_BLOCK - settings.window_ms - tail_ms
    return isinstance(slack_ms, int) and slack_ms >= 0
