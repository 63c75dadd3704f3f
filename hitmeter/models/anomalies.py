"""Unsupervised anomaly detection on each client's daily traffic.

Requests made with a leaked key differ in source address, site, time of day and request group.
Each day's distribution over these four facets is therefore compared with the client's
distribution on its other days. Since some clients vary more than others, that distance is then
compared with the client's own baseline distance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hitmeter.functions.ticks import DAY_MS, HOUR_MS, floor_div, utc_date
from hitmeter.operators.ordered import with_running_total
from hitmeter.operators.request_log import deduplicate_requests
from hitmeter.scratch import materialize

FACETS = ("group", "site", "address", "hour")
TIME_OF_DAY_MS = 4 * HOUR_MS
# Weight of the population mean in a client's baseline, in days of the client's own history.
PRIOR_DAYS = 2
# A day with this many requests gets a confidence weight of 0.5.
PRIOR_REQUESTS = 5
# Prevents a facet with near-zero variance from amplifying rounding noise.
MIN_STDDEV = 0.05
SCORE_DIGITS = 4

CLIENT_DAY_KEY = ["client", "usage_date"]


def compute_facet_novelty(request_log: DataFrame) -> DataFrame:
    """Compare each client's daily distribution per `facet` with that of its other days.

    `novelty` is the squared Hellinger distance: 0 for identical distributions, 1 for disjoint
    ones, and null if there are no other days. Days are weighted equally so that a traffic spike
    cannot dominate the baseline.
    """
    facet_exprs = {
        "group": F.col("request_group"),
        "site": F.col("site"),
        "address": F.col("source_addr"),
        "hour": floor_div(F.pmod("arrival_ms", F.lit(DAY_MS)), TIME_OF_DAY_MS).cast(
            "string"
        ),
    }
    columns = ("client", "request_group", "site", "source_addr", "arrival_ms")
    value_counts = materialize(
        deduplicate_requests(request_log.dropna(subset="client"), *columns)
        .withColumns({"usage_date": utc_date("arrival_ms"), **facet_exprs})
        .unpivot(CLIENT_DAY_KEY, list(FACETS), "facet", "value")
        .dropna(subset="value")
        .groupBy(*CLIENT_DAY_KEY, "facet", "value")
        .agg(F.count("*").alias("uses"))
    )
    daily_totals = (
        value_counts.groupBy(*CLIENT_DAY_KEY, "facet")
        .agg(F.sum("uses").alias("requests"))
        .withColumn(
            "other_days", F.count("*").over(Window.partitionBy("client", "facet")) - 1
        )
    )
    share = F.col("uses") / F.col("requests")
    other_days_share_sum = (
        F.sum(share).over(Window.partitionBy("client", "facet", "value")) - share
    )
    baseline_share = F.try_divide(
        F.greatest(other_days_share_sum, F.lit(0.0)), "other_days"
    )
    return (
        value_counts.join(daily_totals, [*CLIENT_DAY_KEY, "facet"])
        .withColumn("overlap", F.sqrt(share * baseline_share))
        .groupBy(*CLIENT_DAY_KEY, "facet", "requests", "other_days")
        .agg(F.round(1 - F.sum("overlap"), 9).alias("novelty"))
    )


def score_daily_anomalies(request_log: DataFrame) -> DataFrame:
    """Compute an anomaly `score` per client and day, and its descending rank as `place`.

    The score sums each facet's novelty in excess of the client's baseline, in standard
    deviations. It is discounted for clients with little history and days with few requests.
    `main_facet` is the largest contributor. Tied scores share a rank.
    """
    novelty = F.col("novelty")
    other_days = F.col("other_days")
    novelty_df = materialize(compute_facet_novelty(request_log))
    # One row per facet, so this is small enough to broadcast.
    population_stats = novelty_df.groupBy("facet").agg(
        F.avg(novelty).alias("common"),
        F.greatest(F.stddev_pop(novelty), F.lit(MIN_STDDEV)).alias("spread"),
    )
    other_days_novelty_sum = (
        F.sum(novelty).over(Window.partitionBy("client", "facet")) - novelty
    )
    baseline = (other_days_novelty_sum + PRIOR_DAYS * F.col("common")) / (
        other_days + PRIOR_DAYS
    )
    requests = F.col("requests")
    confidence = (
        other_days / (other_days + PRIOR_DAYS) * requests / (requests + PRIOR_REQUESTS)
    )
    facet_score = F.greatest(
        confidence * (novelty - baseline) / F.col("spread"), F.lit(0.0)
    )
    top_facet = F.max(F.when(F.col("surprise") > 0, F.struct("surprise", "facet")))
    scored_df = (
        novelty_df.join(F.broadcast(population_stats), "facet")
        .withColumn("surprise", facet_score)
        .groupBy(*CLIENT_DAY_KEY)
        .agg(
            F.max("requests").alias("requests"),
            F.max(other_days).alias("other_days"),
            *(
                F.max(F.when(F.col("facet") == facet, novelty)).alias(
                    f"{facet}_novelty"
                )
                for facet in FACETS
            ),
            top_facet["facet"].alias("main_facet"),
            F.round(F.sum("surprise"), SCORE_DIGITS).alias("score"),
        )
    )
    return _with_rank(materialize(scored_df))


def _with_rank(scored_df: DataFrame) -> DataFrame:
    """Rank rows using cumulative counts per score, which avoids a global sort."""
    scale = 10**SCORE_DIGITS
    bucketed_df = scored_df.withColumn(
        "step", F.round(-F.col("score") * scale).cast("bigint")
    )
    score_counts = bucketed_df.groupBy("step").agg(F.count("*").alias("days"))
    ranks = with_running_total(score_counts, "step", scale, "days", "through").select(
        "step", (F.col("through") - F.col("days") + 1).alias("place")
    )
    return bucketed_df.join(ranks, "step").drop("step")
