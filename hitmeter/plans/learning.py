"""Jobs that train and apply models on the request log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from hitmeter.files import write_and_read
from hitmeter.functions.ticks import midnight_ms
from hitmeter.models import abuse, anomalies, forecast, leaks, segments
from hitmeter.operators.request_log import get_valid_requests
from hitmeter.scratch import materialize, new_output_path
from hitmeter.sources.tables import (
    ABUSE_REVIEWS,
    LEAK_REVIEWS,
    RECENT_REQUESTS,
    REQUEST_LOG,
)


def abuse_scores(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    test_from: dt.date = dt.date(2025, 3, 24),
) -> DataFrame:
    """Train an abuse classifier on labels from operator reviews and score every client.

    Reviews on or after `test_from` are held out as the test set. The model is saved to
    `<output>/model` and its test metrics to `<output>/quality`.
    """
    output = output or new_output_path(spark, "abuse")
    features = abuse.build_client_features(REQUEST_LOG.read(spark, data_dir))
    reviews = ABUSE_REVIEWS.read(spark, data_dir)
    clients = materialize(abuse.with_labels(features, reviews, midnight_ms(test_from)))
    abuse.train(clients, f"{output}/model")
    scored = abuse.score(clients, f"{output}/model")
    abuse.evaluate(scored).write.parquet(f"{output}/quality")
    return scored.select("client", "data_split", "label", "score")


def client_usage_segments(
    spark: SparkSession, data_dir: str, output: str | None = None, count: int = 4
) -> DataFrame:
    """Cluster clients by volume, weight and burstiness, saving centroids to `<output>/centres`."""
    output = output or new_output_path(spark, "segments")
    requests = get_valid_requests(REQUEST_LOG.read(spark, data_dir))
    profiles = materialize(segments.build_usage_profiles(requests))
    centroids = write_and_read(
        segments.fit_centroids(profiles, count), f"{output}/centres"
    )
    return segments.assign_segments(profiles, centroids)


def load_forecast(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    date: dt.date = dt.date(2025, 3, 10),
) -> DataFrame:
    """Forecast each group's hourly requests for `date` from the preceding days.

    Error metrics for the forecast and two baselines are written to `<output>/errors`.
    """
    output = output or new_output_path(spark, "forecast")
    hourly_counts = materialize(
        forecast.count_hourly_requests(REQUEST_LOG.read(spark, data_dir))
    )
    forecasts = write_and_read(
        forecast.forecast_day(hourly_counts, date), f"{output}/forecasts"
    )
    forecast.evaluate_forecasts(forecasts).write.parquet(f"{output}/errors")
    return forecasts.select(
        "request_group", "hour_ms", "actual_requests", "forecast_requests"
    )


def unusual_client_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank days on which a client's usage deviates from its baseline, e.g. after a key leak."""
    return anomalies.score_daily_anomalies(REQUEST_LOG.read(spark, data_dir))


def leaked_key_days(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score recent days for the risk of a compromised key and attach any review labels.

    Labels do not affect the score. They are used for the evaluation metrics in `<output>/quality`.
    """
    output = output or new_output_path(spark, "leaks")
    recent, history = (
        table.read(spark, data_dir) for table in (RECENT_REQUESTS, REQUEST_LOG)
    )
    reviews = LEAK_REVIEWS.read(spark, data_dir)
    daily_scores = materialize(
        leaks.with_verdicts(leaks.score_leak_risk(recent, history), reviews)
    )
    leaks.quality(daily_scores).write.parquet(f"{output}/quality")
    return daily_scores
