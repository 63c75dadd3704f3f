"""Usage reports over the archived request log.

Every function expects the output of `request_log.get_valid_requests`.
"""

from __future__ import annotations

from collections.abc import Mapping
from types import MappingProxyType

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hitmeter.functions.ticks import HOUR_MS, MINUTE_MS, SECOND_MS, floor_to, utc_date
from hitmeter.operators.request_log import PAIR_COLUMNS
from hitmeter.operators.windows import partition_by_time_span

TRAILING_LENGTHS_MS = MappingProxyType(
    {
        "hits_1s": SECOND_MS,
        "hits_10s": 10 * SECOND_MS,
        "hits_1m": MINUTE_MS,
        "hits_1h": HOUR_MS,
    }
)


def compute_trailing_usage(
    requests: DataFrame, lengths_ms: Mapping[str, int] = TRAILING_LENGTHS_MS
) -> DataFrame:
    """Sum hits for each request's group and client over trailing windows that include the request.

    Each sum is the difference of two running totals, so a one-hour window costs no more than a
    one-second window. The totals are computed over per-millisecond aggregates rather than
    individual requests, and are partitioned by time span.
    """
    join_keys = [*PAIR_COLUMNS, "event_ms"]
    hits_per_ms = requests.groupBy(*join_keys).agg(F.sum("hits").alias("hits"))
    span_window = Window.partitionBy(*PAIR_COLUMNS, "span_ms").orderBy("event_ms")

    def sum_hits_up_to(offset_ms: int) -> Column:
        frame = span_window.rangeBetween(Window.unboundedPreceding, offset_ms)
        return F.zeroifnull(F.sum("hits").over(frame))

    usage = (
        partition_by_time_span(
            hits_per_ms, PAIR_COLUMNS, "event_ms", max(lengths_ms.values()), 1
        )
        .withColumns(
            {
                name: sum_hits_up_to(0) - sum_hits_up_to(-length)
                for name, length in lengths_ms.items()
            }
        )
        .filter(F.col("event_ms") >= F.col("span_ms"))
    )
    return requests.join(usage, join_keys).select("request_id", *lengths_ms)


def roll_up_usage(requests: DataFrame) -> DataFrame:
    """Compute a cube of requests, hits and exact distinct clients by date, site and group.

    A null dimension marks a subtotal. The log is pre-aggregated by dimensions and client before
    the cube expands it into eight grouping sets.
    """
    dimensions = ("usage_date", "site", "request_group")
    return (
        requests.withColumn("usage_date", utc_date("event_ms"))
        .groupBy(*dimensions, "client")
        .agg(F.count("*").alias("requests"), F.sum("hits").alias("hits"))
        .cube(*dimensions)
        .agg(
            F.sum("requests").alias("requests"),
            F.sum("hits").alias("hits"),
            F.count_distinct("client").alias("distinct_clients"),
        )
    )


def detect_usage_spikes(
    requests: DataFrame,
    lookback_hours: int = 168,
    min_hours: int = 5,
    deviations: int = 3,
) -> DataFrame:
    """Return the hours in which the z-score of a client's hits exceeds `deviations`.

    The baseline is the client's active hours in the preceding `lookback_hours`, and must contain
    at least `min_hours` of them. The comparison uses integer arithmetic to avoid rounding errors.
    """
    hourly_usage = requests.groupBy(
        "client", floor_to("event_ms", HOUR_MS).alias("hour_ms")
    ).agg(F.sum("hits").alias("hits"))
    client_window = Window.partitionBy("client").orderBy("hour_ms")

    def sum_over_baseline(value: Column) -> Column:
        def sum_before(offset_ms: int) -> Column:
            frame = client_window.rangeBetween(Window.unboundedPreceding, offset_ms - 1)
            return F.zeroifnull(F.sum(value).over(frame))

        return sum_before(0) - sum_before(-lookback_hours * HOUR_MS)

    hits = F.col("hits").cast("decimal(19,0)")
    n = F.col("baseline_hours")
    total = F.col("total")
    sum_squares = F.col("squares")
    # The deviation from the mean is scaled by n, and the variance by n squared.
    scaled_deviation = n * hits - total
    scaled_variance = n * sum_squares - total * total
    return (
        hourly_usage.withColumns(
            {
                "baseline_hours": sum_over_baseline(F.lit(1)),
                "total": sum_over_baseline(hits),
                "squares": sum_over_baseline(hits * hits),
            }
        )
        .filter((n >= min_hours) & (scaled_variance > 0) & (scaled_deviation > 0))
        .filter(scaled_deviation * scaled_deviation > scaled_variance * deviations**2)
        .select(
            "client",
            "hour_ms",
            "hits",
            "baseline_hours",
            (total.cast("double") / n).alias("baseline_mean"),
            (F.sqrt(scaled_variance) / n).alias("baseline_sd"),
            (scaled_deviation / F.sqrt(scaled_variance)).alias("z_score"),
        )
    )
