"""Approximate aggregations using sketches whose size is independent of key or client count."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitmeter.functions.ticks import MINUTE_MS, floor_to, utc_date
from hitmeter.operators.capacity import counts_by_group
from hitmeter.operators.ordered import explode_ticks
from hitmeter.operators.request_log import PAIR_COLUMNS, deduplicate_requests
from hitmeter.settings import DEFAULT_SETTINGS, Windowing

# 2^14 HyperLogLog registers: 16 KiB and a standard error of 0.8%.
HLL_LG_CONFIG_K = 14
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
# The error of a frequent-items sketch is at most 3.5 / slots of the total count.
SLOTS_PER_HEAVY_KEY = 40


def estimate_active_keys(
    requests: DataFrame, settings: Windowing = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate the number of distinct keys seen in the two windows before each tick.

    One sketch is built per batch, and only the sketches are exploded across ticks.
    """
    batch_sketches = (
        requests.groupBy(F.col("batch_ms").alias("from_ms"))
        .agg(_build_hll_sketch("tracking_key").alias("sketch"))
        .withColumn("to_ms", F.col("from_ms") + settings.active_ms)
    )
    return (
        explode_ticks(batch_sketches, settings.slide_ms)
        .groupBy("tick_ms")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("estimated_keys"))
    )


def build_daily_client_sketches(log: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog `sketch` of clients per request group and UTC date."""
    return (
        log.dropna(subset=[*PAIR_COLUMNS, "event_ms"])
        .groupBy("request_group", utc_date("event_ms").alias("usage_date"))
        .agg(_build_hll_sketch("client").alias("sketch"))
    )


def estimate_distinct_clients(sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing seven-day distinct clients per group and date."""
    is_same_day = F.col("age") == 0
    return (
        sketches.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(6))))
        .groupBy("request_group", F.date_add("usage_date", "age").alias("usage_date"))
        .agg(
            F.max(F.when(is_same_day, F.hll_sketch_estimate("sketch"))).alias(
                "day_clients"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("week_clients"),
        )
        .filter(F.col("day_clients").isNotNull())
    )


def find_heavy_hitters(
    messages: DataFrame, period_ms: int = 5 * MINUTE_MS, share: float = 0.01
) -> DataFrame:
    """Find the keys that account for at least `share` of a period's messages.

    False positives are possible, but never for keys below half of `share`.
    """
    # Sketch error is under `share` / 10, so a threshold midway between the bounds satisfies both.
    threshold = 0.75 * share
    top_k = math.ceil(2 / share)
    slots = math.ceil(SLOTS_PER_HEAVY_KEY / share)
    frequent_items = F.call_function(
        "approx_top_k", F.col("tracking_key"), F.lit(top_k), F.lit(slots)
    )
    return (
        messages.filter(F.col("tracking_key").isNotNull())
        .groupBy(floor_to("arrival_ms", period_ms).alias("period_ms"))
        .agg(frequent_items.alias("frequent"), F.count("*").alias("period_messages"))
        .select(
            "period_ms",
            F.inline("frequent").alias("tracking_key", "estimated_messages"),
            "period_messages",
        )
        .filter(F.col("estimated_messages") >= threshold * F.col("period_messages"))
    )


def estimate_count_quantiles(
    requests: DataFrame,
    settings: Windowing = DEFAULT_SETTINGS,
    percentiles: Sequence[int] = (50, 90, 99),
) -> DataFrame:
    """Estimate percentiles of each group's non-zero hit counts, measured per key and tick."""
    quantiles = F.percentile_approx(
        "hit_count", [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    percentile_pairs = F.arrays_zip(F.lit(list(percentiles)), "quantiles")
    return (
        counts_by_group(requests, settings)
        .filter(F.col("hit_count") != 0)
        .groupBy("encoded_group")
        .agg(quantiles.alias("quantiles"))
        .select(
            "encoded_group",
            F.inline(percentile_pairs).alias("percent_point", "estimated_count"),
        )
    )


@dataclass(frozen=True)
class UsageSketch:
    """A count-min sketch of hits per client, stored as a table of `depth` by `width` cells.

    It never underestimates. With the default dimensions, the probability of overestimating by
    more than 0.01% of total hits is under 0.3%.
    """

    depth: int = 5
    width: int = 1 << 15

    def build(self, log: DataFrame) -> DataFrame:
        """Sum the log's positive `hits` per `cell`, filling empty cells with zero."""
        positive_requests = log.filter(
            F.col("client").isNotNull() & (F.col("hits") > 0)
        )
        zero_cells = log.sparkSession.range(self.depth * self.width).select(
            "id", F.lit(0)
        )
        return (
            deduplicate_requests(positive_requests, "client", "hits")
            .select(self._cells(), "hits")
            .union(zero_cells)
            .groupBy("cell")
            .agg(F.sum("hits").alias("hits"))
        )

    def estimate(self, cells: DataFrame, clients: DataFrame) -> DataFrame:
        """Broadcast the sketch and return each client's minimum cell value as `estimated_hits`."""
        return (
            clients.select("client", self._cells())
            .join(F.broadcast(cells), "cell")
            .groupBy("client")
            .agg(F.min("hits").alias("estimated_hits"))
        )

    def _cells(self) -> Column:
        cell_ids = (
            row * self.width
            + F.pmod(F.xxhash64(F.lit(row), "client"), F.lit(self.width))
            for row in range(self.depth)
        )
        return F.explode(F.array(*cell_ids)).alias("cell")


def sample_by_weight(log: DataFrame, hits_threshold: int = 25) -> DataFrame:
    """Sample requests with probability proportional to absolute hits, and add `sample_weight`.

    Requests and refunds of at least `hits_threshold` hits are always included. The sum of `hits`
    times `sample_weight` is an unbiased estimate of any subset's usage. Sampling uses a hash of
    the request ID, so it is deterministic across reruns and task retries.
    """
    probability = F.least(
        F.abs(F.col("hits").cast("double")) / hits_threshold, F.lit(1.0)
    )
    uniform_hash = F.shiftrightunsigned(F.xxhash64("request_id"), 11) / float(1 << 53)
    sampled = log.filter(F.col("hits").isNotNull() & (uniform_hash < probability))
    return deduplicate_requests(sampled, *PAIR_COLUMNS, "hits").withColumn(
        "sample_weight", 1 / probability
    )


def _build_hll_sketch(string_col: str) -> Column:
    # Hash the values first because the sketch ignores empty strings.
    return F.hll_sketch_agg(F.xxhash64(string_col), HLL_LG_CONFIG_K)
