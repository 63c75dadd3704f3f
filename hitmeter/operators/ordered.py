"""Order-dependent operations that avoid sorting all of a key's rows in one task.

A window partitioned only by key sends all of that key's rows to one task. To limit skew, these
operations first work within blocks of the ordering column, then combine only one or two rows
per block across the key.

A *period* is a row with `from_ms` and an exclusive `to_ms`.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hitmeter.functions.ticks import MINUTE_MS, ceil_to, floor_div, floor_to
from hitmeter.operators.groups import Aggregate

BLOCK_MS = 5 * MINUTE_MS
TICKS_PER_ARRAY = 4_096
RANK_BANDS_PER_DOUBLING = 64


def explode_ticks(
    periods: DataFrame,
    step_ms: int | Column,
    output_col: str = "tick_ms",
    bounds: tuple[Column, Column] | None = None,
) -> DataFrame:
    """Explode each period to one row per multiple of `step_ms` in it, stored in `output_col`.

    If provided, `bounds` overrides `from_ms` and `to_ms`.
    """
    from_ms, to_ms = bounds or (F.col("from_ms"), F.col("to_ms"))
    first_ms = ceil_to(from_ms, step_ms)
    last_ms = to_ms - 1
    step = F.lit(step_ms).cast("bigint")
    # Explode in two stages to bound the array size regardless of period length.
    stride = step * TICKS_PER_ARRAY
    stride_end = F.least(last_ms, F.col("_stride") + stride - 1)
    return (
        periods.filter(first_ms <= last_ms)
        .withColumn("_stride", F.explode(F.sequence(first_ms, last_ms, stride)))
        .withColumn(output_col, F.explode(F.sequence("_stride", stride_end, step)))
        .drop("_stride")
    )


def with_lead(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    block_size: int,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Add `next_<name>` for `order_col` and `extra_cols`, taken from the key's next row.

    `order_col` must be an integer column that is unique within a key. The first row of each block
    is found by aggregation and copied into the previous block, so the data is sorted only once.
    """
    source_block = floor_to(order_col, block_size)
    with_block = df.withColumn("_block", source_block)
    boundary_rows = (
        with_block.groupBy(*keys, "_block")
        .agg(
            F.min(order_col).alias(order_col),
            *(F.min_by(c, order_col).alias(c) for c in extra_cols),
        )
        .withColumn(
            "_block", F.lag("_block").over(Window.partitionBy(*keys).orderBy("_block"))
        )
        .dropna(subset="_block")
    )
    block_window = Window.partitionBy(*keys, "_block").orderBy(order_col)
    return (
        with_block.unionByName(boundary_rows, allowMissingColumns=True)
        .repartition(*keys, "_block")
        .withColumns(
            {
                f"next_{name}": F.lead(name).over(block_window)
                for name in (order_col, *extra_cols)
            }
        )
        .filter(F.col("_block") == source_block)
        .drop("_block")
    )


def merge_intervals(
    periods: DataFrame,
    keys: Sequence[str],
    aggregations: Mapping[str, Aggregate],
    block_ms: int = BLOCK_MS,
) -> DataFrame:
    """Merge adjacent or overlapping periods per key. No period may be nested inside another.

    `aggregations` maps additional columns to the aggregate function used to merge them.
    """

    def merge_within_blocks(df: DataFrame) -> DataFrame:
        block_window = Window.partitionBy(*keys, "_block").orderBy("from_ms")
        running_window = block_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        follows_gap = F.col("from_ms") > F.lag("to_ms").over(block_window)
        return (
            df.withColumn("_gaps", F.count_if(follows_gap).over(running_window))
            .groupBy(*keys, "_block", "_gaps")
            .agg(
                F.min("from_ms").alias("from_ms"),
                F.max("to_ms").alias("to_ms"),
                *(
                    aggregate(name).alias(name)
                    for name, aggregate in aggregations.items()
                ),
            )
        )

    block_intervals = merge_within_blocks(
        _repartition_by_block(periods, keys, "from_ms", block_ms)
    )
    # Only a block's first interval and one that reaches the block's end can merge across blocks.
    # Move those to a shared null block for the second pass; the rest keep their block.
    is_interior = (F.col("_gaps") > 0) & (F.col("to_ms") < F.col("_block") + block_ms)
    regrouped = block_intervals.withColumn(
        "_block", F.when(is_interior, F.col("_block"))
    )
    return merge_within_blocks(regrouped).drop("_block", "_gaps")


def with_running_total(
    df: DataFrame, order_col: str, block_size: int, value_col: str, output_col: str
) -> DataFrame:
    """Add `output_col`, the global running sum of the integer `value_col` ordered by `order_col`.

    Only the per-block totals are processed in a single task.
    """
    with_block = df.withColumn("_block", floor_to(order_col, block_size))
    # Partitioning by a foldable constant would trigger Spark's single-partition warning.
    global_window = Window.partitionBy(F.col("_block") % 1).orderBy("_block")
    block_offset = F.sum(F.sum(value_col)).over(
        global_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    block_running_sum = F.sum(value_col).over(
        Window.partitionBy("_block").orderBy(order_col)
    )
    with_offset = with_block.join(
        with_block.groupBy("_block").agg(block_offset.alias("_earlier")), "_block"
    )
    return with_offset.select(
        *df.columns, (block_running_sum + F.zeroifnull("_earlier")).alias(output_col)
    )


def with_following_min(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block_size: int,
    minimums: Mapping[str, str],
) -> DataFrame:
    """Add minimums over all following rows with the same key, or null for the key's last row.

    `minimums` maps output columns to source columns. `order` must be unique within a key, and
    its first column must be an integer.
    """
    with_block = df.withColumn("_block", floor_to(order[0], block_size))
    key_window = Window.partitionBy(*keys).orderBy(F.desc("_block"))
    block_window = Window.partitionBy(*keys, "_block").orderBy(*map(F.desc, order))

    def following_min(column: Column | str, desc_window: Window) -> Column:
        return F.min(column).over(
            desc_window.rowsBetween(Window.unboundedPreceding, -1)
        )

    later_block_mins = with_block.groupBy(*keys, "_block").agg(
        *(
            following_min(F.min(source), key_window).alias(name)
            for name, source in minimums.items()
        )
    )
    overall_mins = {
        name: F.least(name, following_min(source, block_window))
        for name, source in minimums.items()
    }
    return (
        with_block.join(later_block_mins, [*keys, "_block"])
        .withColumns(overall_mins)
        .drop("_block")
    )


def compute_exact_percentiles(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weight_col: str,
    percentiles: Sequence[int],
) -> DataFrame:
    """Compute nearest-rank percentiles per key, at rank ceil(p * n / 100) of n ascending values.

    `histogram` has one row per key and integer `value_col`, with its frequency in `weight_col`.
    The result has n as `total` and, for each percentile p, the value as `p<p>` and the number of
    greater values as `above_p<p>`.

    Values are first counted in logarithmic bands, at most a few thousand per key. Only the bands
    that contain a target rank are then sorted.
    """
    magnitude = F.floor(
        F.log2(F.abs(F.col(value_col).cast("double")) + 1) * RANK_BANDS_PER_DOUBLING
    )
    with_band = histogram.withColumn(
        "_band", (F.signum(value_col) * magnitude).cast("int")
    )

    def contains_rank(cumulative_col: str, count_col: str) -> Column:
        return F.col("_position").between(
            F.col(cumulative_col) - F.col(count_col) + 1, F.col(cumulative_col)
        )

    key_window = Window.partitionBy(*keys)
    target_bands = (
        with_band.groupBy(*keys, "_band")
        .agg(F.sum(weight_col).alias("_in_band"))
        .withColumn(
            "_through_band", F.sum("_in_band").over(key_window.orderBy("_band"))
        )
        .withColumn("_total", F.sum("_in_band").over(key_window))
        .withColumn("_percent", F.explode(F.lit(list(percentiles))))
        .withColumn(
            "_position", floor_div(F.col("_total") * F.col("_percent") + 99, 100)
        )
        .filter(contains_rank("_through_band", "_in_band"))
    )
    band_window = Window.partitionBy(*keys, "_band", "_percent").orderBy(value_col)
    cumulative_count = (
        F.col("_through_band") - F.col("_in_band") + F.sum(weight_col).over(band_window)
    )
    percentile_rows = (
        with_band.join(target_bands, [*keys, "_band"])
        .withColumn("_through", cumulative_count)
        .filter(contains_rank("_through", weight_col))
    )
    exprs_by_prefix = {
        "p": F.col(value_col),
        "above_p": F.col("_total") - F.col("_through"),
    }
    return percentile_rows.groupBy(*keys).agg(
        F.max("_total").alias("total"),
        *(
            F.max(F.when(F.col("_percent") == percentile, expr)).alias(
                f"{prefix}{percentile}"
            )
            for percentile in percentiles
            for prefix, expr in exprs_by_prefix.items()
        ),
    )


def _repartition_by_block(
    df: DataFrame, keys: Sequence[str], order_col: str, block_size: int
) -> DataFrame:
    # Repartition explicitly, or the window would reuse an upstream partitioning by key alone.
    return df.withColumn("_block", floor_to(order_col, block_size)).repartition(
        *keys, "_block"
    )
