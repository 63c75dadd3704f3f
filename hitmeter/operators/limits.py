"""Compare logged traffic with rate limits to detect breaches and recommend new limits.

Unless stated otherwise, `requests` is the output of `request_log.get_valid_requests`, windows
use event time across all sites, and pairs without a limit are excluded.

No join here uses a broadcast hint. Spark broadcasts a side once it has measured it as small, and
a high-volume client's rows are aggregated to ticks before the join with accounts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hitmeter.functions.ticks import HOUR_MS, SECOND_MS, floor_div, floor_to, utc_date
from hitmeter.functions.wire import extract_encoded_group
from hitmeter.operators.capacity import peak_candidate
from hitmeter.operators.ordered import (
    explode_ticks,
    compute_exact_percentiles,
    merge_intervals,
)
from hitmeter.operators.request_log import (
    PAIR_COLUMNS,
    batch_by_event_time,
    deduplicate_requests,
)
from hitmeter.operators.windows import compute_sliding_sum
from hitmeter.scratch import materialize
from hitmeter.settings import DEFAULT_SETTINGS, MeterSettings

LIMIT_KEY = ["request_group", "tier"]
CANDIDATE_PERCENTS = (50, 75, 100, 150, 200)
QUOTA_BUCKET_MS = 10 * SECOND_MS


def deduplicate_limits(limits: DataFrame) -> DataFrame:
    """Deduplicate limits by request group and tier, keeping the strictest values."""
    return limits.groupBy(*LIMIT_KEY).agg(
        F.min("window_hits").alias("window_hits"),
        F.min("daily_hits").alias("daily_hits"),
    )


def join_limits(
    df: DataFrame,
    accounts: DataFrame,
    limits: DataFrame,
    limit_col: str = "window_hits",
) -> DataFrame:
    """Add each pair's `tier` and `limit_col` columns, dropping pairs without that limit."""
    active_limits = (
        deduplicate_limits(limits)
        .select(*LIMIT_KEY, limit_col)
        .filter(F.col(limit_col).isNotNull())
    )
    return df.join(accounts.select("client", "tier"), "client").join(
        active_limits, LIMIT_KEY
    )


def filter_over_limit(
    counts: DataFrame, accounts: DataFrame, limits: DataFrame
) -> DataFrame:
    """Return the rows whose `hit_count` exceeds their pair's limit, with `window_hits` added.

    Counts within their group's strictest limit are filtered out before the join with accounts.
    """
    strictest_limits = limits.groupBy("request_group").agg(
        F.min("window_hits").alias("strictest")
    )
    candidates = (
        counts.join(strictest_limits, "request_group")
        .filter(F.col("hit_count") > F.col("strictest"))
        .drop("strictest")
    )
    return join_limits(candidates, accounts, limits).filter(
        F.col("hit_count") > F.col("window_hits")
    )


def detect_limit_crossings(
    counts: DataFrame, accounts: DataFrame, limits: DataFrame
) -> DataFrame:
    """Emit an `alert` for each row of `windows.compute_tick_counts` where a key crosses its limit.

    Limits apply only to keys in the producer's exact encoding, so the join uses URL-encoded names.
    """
    key = F.col("tracking_key")
    key_parts = {
        "request_group": extract_encoded_group(key),
        "client": F.substr(key, F.instr(key, ":") + 1),
    }
    with_limits = join_limits(
        counts.withColumns(key_parts),
        accounts.withColumn("client", F.url_encode("client")),
        limits.withColumn("request_group", F.url_encode("request_group")),
    )
    is_over = F.col("hit_count") > F.col("window_hits")
    was_over = F.col("previous_hit_count") > F.col("window_hits")
    alert = F.when(is_over, "raised").otherwise("cleared")
    return with_limits.filter(is_over != was_over).select(
        "tracking_key", "tick_ms", alert.alias("alert"), "hit_count", "window_hits"
    )


def find_uncovered_usage(
    log: DataFrame, accounts: DataFrame, limits: DataFrame
) -> DataFrame:
    """Summarize raw log traffic for each pair without a limit, with the first matching `reason`."""
    pair_usage = (
        deduplicate_requests(log, *PAIR_COLUMNS, "hits", "arrival_ms")
        .groupBy(*PAIR_COLUMNS)
        .agg(
            F.count("*").alias("requests"),
            F.zeroifnull(F.sum("hits")).alias("hits"),
            F.max("arrival_ms").alias("last_arrival_ms"),
        )
    )
    registered_clients = accounts.select(
        "client", "tier", F.lit(True).alias("registered")
    )
    configured_limits = deduplicate_limits(limits).select(
        *LIMIT_KEY, F.lit(True).alias("listed")
    )
    reason = (
        F.when(F.isnull("client"), "anonymous")
        .when(F.isnull("registered"), "no_account")
        .when(F.isnull("tier"), "no_tier")
        .when(F.isnull("request_group"), "no_group")
        .when(F.isnull("listed"), "no_limit")
    )
    return (
        pair_usage.join(registered_clients, "client", "left")
        .join(configured_limits, LIMIT_KEY, "left")
        .withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .select(
            "client", "request_group", "reason", "requests", "hits", "last_arrival_ms"
        )
    )


def find_breach_episodes(
    requests: DataFrame,
    accounts: DataFrame,
    limits: DataFrame,
    settings: MeterSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return each run of consecutive ticks at which a pair exceeded its limit, with its peak."""
    breaches = filter_over_limit(
        _compute_pair_counts(requests, settings), accounts, limits
    )
    tick = F.col("tick_ms")
    interval_cols = {
        "from_ms": tick,
        "to_ms": tick + settings.slide_ms,
        "peak": peak_candidate(),
    }
    aggregations = {"peak": F.max, "window_hits": F.max}
    episodes = merge_intervals(
        breaches.withColumns(interval_cols), PAIR_COLUMNS, aggregations
    )
    return episodes.select(
        *PAIR_COLUMNS,
        F.col("from_ms").alias("first_tick_ms"),
        (F.col("to_ms") - settings.slide_ms).alias("last_tick_ms"),
        F.col("peak.count").alias("peak_count"),
        (-F.col("peak.earliness")).alias("peak_tick_ms"),
        "window_hits",
    )


def compute_retry_after(
    requests: DataFrame,
    accounts: DataFrame,
    limits: DataFrame,
    settings: MeterSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """For each over-limit tick, compute how long the pair must be idle to get back within its limit."""
    oldest_first = Window.partitionBy(*PAIR_COLUMNS, "tick_ms").orderBy("batch_ms")
    excess = F.col("hit_count") - F.col("window_hits")
    expires_in_ms = F.col("batch_ms") + settings.window_ms - F.col("tick_ms")
    return (
        _get_breach_batches(requests, accounts, limits, settings)
        .withColumn(
            "enough_ms",
            F.when(F.sum("hits").over(oldest_first) >= excess, expires_in_ms),
        )
        .groupBy(*PAIR_COLUMNS, "tick_ms", excess.alias("excess_hits"))
        .agg(
            F.coalesce(F.min("enough_ms"), F.lit(settings.window_ms)).alias(
                "retry_after_ms"
            )
        )
    )


def find_cross_site_breaches(
    requests: DataFrame,
    accounts: DataFrame,
    limits: DataFrame,
    settings: MeterSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Find the ticks at which a pair exceeds its limit in total but not at any single site."""
    breach_keys = (*PAIR_COLUMNS, "tick_ms", "hit_count", "window_hits")
    return (
        _get_breach_batches(requests, accounts, limits, settings, "site")
        .groupBy(*breach_keys, "site")
        .agg(F.sum("hits").alias("site_count"))
        .groupBy(*breach_keys)
        .agg(F.count("*").alias("sites"), F.max("site_count").alias("top_site_count"))
        .filter(F.col("top_site_count") <= F.col("window_hits"))
        .withColumnRenamed("hit_count", "total_count")
        .select(
            *PAIR_COLUMNS,
            "tick_ms",
            "total_count",
            "sites",
            "top_site_count",
            "window_hits",
        )
    )


def simulate_scaled_limits(
    requests: DataFrame,
    accounts: DataFrame,
    limits: DataFrame,
    percents: Sequence[int] = CANDIDATE_PERCENTS,
    settings: MeterSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Count the clients and ticks that would exceed the limits scaled by each percentage.

    Traffic is first aggregated into a histogram of ticks and client peaks by hit count, so each
    additional percentage is cheap to evaluate.
    """
    ticks = (
        _compute_pair_counts(requests, settings)
        .groupBy(*PAIR_COLUMNS, "hit_count")
        .agg(F.count("*").alias("ticks"))
    )
    peaks = ticks.groupBy(*PAIR_COLUMNS).agg(
        F.max("hit_count").alias("hit_count"), F.lit(1).alias("peaks")
    )
    histogram = (
        ticks.unionByName(peaks, allowMissingColumns=True)
        .join(accounts, "client")
        .groupBy(*LIMIT_KEY, "hit_count")
        .agg(F.sum("ticks").alias("ticks"), F.count("peaks").alias("peaks"))
    )
    scaled = F.col("window_hits").cast("decimal(19,0)") * F.col("limit_percent")
    trial_limits = (
        deduplicate_limits(limits)
        .dropna(subset="window_hits")
        .withColumn("limit_percent", F.explode(F.lit(sorted(set(percents)))))
        .select(
            *LIMIT_KEY, "limit_percent", floor_div(scaled, 100).alias("trial_limit")
        )
    )
    is_over = F.col("hit_count") > F.col("trial_limit")
    return (
        histogram.join(trial_limits, LIMIT_KEY)
        .groupBy(*trial_limits.columns)
        .agg(
            F.sum("peaks").alias("active_clients"),
            F.sum(F.when(is_over, F.col("peaks")).otherwise(0)).alias("clients_over"),
            F.sum(F.when(is_over, F.col("ticks")).otherwise(0)).alias("ticks_over"),
        )
    )


def recommended_limits(
    requests: DataFrame,
    accounts: DataFrame,
    limits: DataFrame,
    settings: MeterSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Recommend a limit for each group and tier at the 95th percentile of client peaks."""
    peaks = materialize(
        _compute_pair_counts(requests, settings)
        .groupBy(*PAIR_COLUMNS)
        .agg(F.max("hit_count").alias("peak"))
        .join(accounts.filter(F.col("tier").isNotNull()), "client")
        .groupBy(*LIMIT_KEY, "peak")
        .agg(F.count("*").alias("clients"))
    )
    return (
        compute_exact_percentiles(peaks, LIMIT_KEY, "peak", "clients", [50, 95])
        .join(deduplicate_limits(limits), LIMIT_KEY, "left")
        .select(
            *LIMIT_KEY,
            F.col("total").alias("active_clients"),
            F.col("p50").alias("median_peak"),
            F.col("p95").alias("suggested_limit"),
            F.col("above_p95").alias("clients_over"),
            F.col("window_hits").alias("current_limit"),
        )
    )


def find_quota_exhaustion(
    requests: DataFrame, accounts: DataFrame, limits: DataFrame
) -> DataFrame:
    """Find each pair's first over-quota request per UTC date and count the requests after it.

    Each day is pre-aggregated into buckets of a few seconds. Requests are sorted only within
    the buckets where the quota could have been exhausted, normally one per day.
    """
    day_keys = [*PAIR_COLUMNS, "usage_date"]
    bucket_keys = [*day_keys, "block_ms"]
    bucketed_requests = requests.withColumns(
        {
            "usage_date": utc_date("event_ms"),
            "block_ms": floor_to("event_ms", QUOTA_BUCKET_MS),
        }
    )
    # Filter explicitly: the join would add this filter to one side only, preventing shuffle reuse.
    bucketed_requests = bucketed_requests.filter(
        F.isnotnull("usage_date") & F.isnotnull("block_ms")
    )
    buckets = bucketed_requests.groupBy(*bucket_keys).agg(
        F.count("*").alias("requests"),
        F.sum("hits").alias("net"),
        F.sum(F.greatest("hits", F.lit(0))).alias("gross"),
    )
    day_window = Window.partitionBy(*day_keys).orderBy("block_ms")
    prior_buckets = day_window.rowsBetween(Window.unboundedPreceding, -1)
    all_buckets = day_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    quota = F.col("daily_hits")
    used_before = F.col("used_before")
    requests_before = F.zeroifnull(F.sum("requests").over(prior_buckets))
    running_totals = {
        "used_before": F.zeroifnull(F.sum("net").over(prior_buckets)),
        "requests_left": F.sum("requests").over(all_buckets) - requests_before,
        "day_hits": F.sum("net").over(all_buckets),
    }
    max_prior_usage = F.max(used_before + F.col("net")).over(prior_buckets)
    buckets = buckets.withColumns(running_totals).withColumn(
        "most_before", max_prior_usage
    )
    candidates = (
        join_limits(buckets, accounts, limits, "daily_hits")
        .filter(F.isnull("most_before") | (F.col("most_before") <= quota))
        .filter(used_before + F.col("gross") > quota)
    )

    bucket_window = Window.partitionBy(*bucket_keys).orderBy("event_ms", "request_id")
    overrun = F.struct(
        F.col("event_ms").alias("exhausted_ms"), "request_id", "requests_after"
    )
    return (
        bucketed_requests.join(candidates, bucket_keys)
        .withColumns(
            {
                "running": used_before + F.sum("hits").over(bucket_window),
                "requests_after": F.col("requests_left")
                - F.count("*").over(bucket_window),
            }
        )
        .filter(F.col("running") > quota)
        .groupBy(*day_keys, "day_hits", "daily_hits")
        .agg(F.min(overrun).alias("first"))
        .select(
            *day_keys,
            "first.request_id",
            "first.exhausted_ms",
            "first.requests_after",
            "day_hits",
            "daily_hits",
        )
    )


def compute_fair_shares(
    requests: DataFrame, retained_fraction: float = 0.8
) -> DataFrame:
    """Compute the max-min fair cap per client that admits `retained_fraction` of a group's hourly hits.

    Clients below the `fair_level` are `granted` their full demand. The level is computed over
    distinct demand values, of which an hour with H hits has at most sqrt(2H).
    """
    hour_keys = ["request_group", "hour_ms"]
    demands = materialize(
        requests.filter(F.col("hits") > 0)
        .withColumn("hour_ms", floor_to("event_ms", HOUR_MS))
        .groupBy(*hour_keys, "client")
        .agg(F.sum("hits").alias("demand"))
    )
    demand_window = Window.partitionBy(*hour_keys).orderBy("demand")
    prior_rows = demand_window.rowsBetween(Window.unboundedPreceding, -1)
    all_rows = demand_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Grant all lower demands in full and split the remaining budget evenly. No such split exceeds
    # the fair level, and the largest one equals it.
    budget = F.sum("hits").over(all_rows) * retained_fraction - F.zeroifnull(
        F.sum("hits").over(prior_rows)
    )
    remaining_clients = F.sum("clients").over(all_rows) - F.zeroifnull(
        F.sum("clients").over(prior_rows)
    )
    # Materialize so Spark can broadcast the levels if small, or else split the join for skewed hours.
    levels = materialize(
        demands.groupBy(*hour_keys, "demand")
        .agg(F.count("*").alias("clients"), F.sum("demand").alias("hits"))
        .withColumn("even_split", budget / remaining_clients)
        .groupBy(*hour_keys)
        .agg(F.max("even_split").alias("fair_level"))
    )
    return demands.join(levels, hour_keys).withColumn(
        "granted", F.least("demand", "fair_level")
    )


def _compute_pair_counts(requests: DataFrame, settings: MeterSettings) -> DataFrame:
    return compute_sliding_sum(
        batch_by_event_time(requests, settings), settings, PAIR_COLUMNS
    )


def _get_breach_batches(
    requests: DataFrame,
    accounts: DataFrame,
    limits: DataFrame,
    settings: MeterSettings,
    *extra_keys: str,
) -> DataFrame:
    """Return each over-limit tick with the `hits` per batch in its window, grouped by `extra_keys`."""
    # Apply the join's null filter explicitly so both uses of the batches share one shuffle.
    batches = (
        batch_by_event_time(requests, settings)
        .filter(F.isnotnull("batch_ms"))
        .groupBy(*PAIR_COLUMNS, "batch_ms", *extra_keys)
        .agg(F.sum("hits").alias("hits"))
    )
    breaches = filter_over_limit(
        compute_sliding_sum(batches, settings, PAIR_COLUMNS), accounts, limits
    )
    window_bounds = (F.col("tick_ms") + 1 - settings.window_ms, F.col("tick_ms") + 1)
    exploded_breaches = explode_ticks(
        breaches, settings.slide_ms, "batch_ms", window_bounds
    )
    return batches.join(exploded_breaches.hint("merge"), [*PAIR_COLUMNS, "batch_ms"])
