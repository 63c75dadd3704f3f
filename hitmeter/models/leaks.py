"""Leaked-key risk scoring for each client's recent days.

An attacker calls from an address the client has never used, and often also uses a new site and
request group. Known values come only from an earlier log, so a leak that lasts for days does not
contaminate the baseline.
"""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitmeter.functions.ticks import utc_date
from hitmeter.operators.request_log import deduplicate_requests
from hitmeter.scratch import materialize

# A client with this many days of history gets a confidence weight of 0.5.
PRIOR_DAYS = 2

CLIENT_DAY_KEY = ["client", "usage_date"]
ROUTE_KEY = ["site", "request_group"]
LEAK_SIGNALS = ["from_new_address", "also_new_site", "also_new_group"]


def score_leak_risk(recent_log: DataFrame, history_log: DataFrame) -> DataFrame:
    """Compute `LEAK_SIGNALS` request counts and a `score` per client and day in `recent_log`.

    The score grows with the logarithm of each count and with the days of history. A client with
    no history scores 0. A null address, site or group never counts as new.
    """
    usage_date = utc_date("arrival_ms").alias("usage_date")
    baseline_df = materialize(
        history_log.select("client", usage_date, "source_addr", *ROUTE_KEY).distinct()
    )

    def flag_new_values(df: DataFrame, column: str) -> DataFrame:
        known_values = baseline_df.select(
            "client", column, F.lit(True).alias("known")
        ).distinct()
        is_new = F.isnotnull(column) & F.isnull("known")
        return (
            df.join(known_values, ["client", column], "left")
            .withColumn(column, is_new)
            .drop("known")
        )

    def sum_requests_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("requests")).otherwise(0))

    columns = ["source_addr", *ROUTE_KEY]
    requests = deduplicate_requests(
        recent_log.dropna(subset="client"), "client", "arrival_ms", *columns
    )
    requests = requests.select(
        "client", usage_date, *columns, F.lit(1).alias("requests")
    )
    # Each join reduces a column to a flag, so even a hot client has few rows in the next join.
    for column in columns:
        totals = requests.groupBy(*CLIENT_DAY_KEY, *columns).agg(
            F.sum("requests").alias("requests")
        )
        requests = flag_new_values(totals, column)

    is_new_address, is_new_site, is_new_group = map(F.col, columns)
    signals = (
        is_new_address,
        is_new_address & is_new_site,
        is_new_address & is_new_group,
    )
    history_days = baseline_df.groupBy("client").agg(
        F.count_distinct("usage_date").alias("known_days")
    )
    confidence = F.col("known_days") / (F.col("known_days") + PRIOR_DAYS)
    return (
        requests.groupBy(CLIENT_DAY_KEY)
        .agg(
            F.sum("requests").alias("requests"),
            *(
                sum_requests_if(signal).alias(name)
                for signal, name in zip(signals, LEAK_SIGNALS)
            ),
        )
        .join(history_days, "client", "left")
        .fillna({"known_days": 0})
        .withColumn("score", confidence * sum(map(F.log1p, LEAK_SIGNALS)))
    )


def with_verdicts(daily_scores: DataFrame, reviews: DataFrame) -> DataFrame:
    """Add `leaked`: the latest non-null verdict per client and day, or null if there is none."""
    latest_verdicts = (
        reviews.dropna(subset="leaked")
        .groupBy("client", utc_date("day_ms").alias("usage_date"))
        .agg(F.max_by("leaked", "review_id").alias("leaked"))
    )
    return daily_scores.join(latest_verdicts, CLIENT_DAY_KEY, "left")


def quality(daily_scores: DataFrame) -> DataFrame:
    """Return one row of metrics for the labelled days: total count, leaked count and ROC AUC."""
    labelled_df = daily_scores.dropna(subset="leaked").withColumn(
        "label", F.col("leaked").cast("double")
    )
    summary = labelled_df.agg(
        F.count("*").alias("days"), F.count_if("leaked").alias("leaked_days")
    )
    total_count, leaked_count = summary.first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score")
    auc = evaluator.evaluate(labelled_df) if 0 < leaked_count < total_count else None
    return summary.withColumn("area_under_roc", F.lit(auc).cast("double"))
