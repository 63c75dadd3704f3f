"""Tests for model accuracy on held-out data, data leakage and degenerate input."""

import datetime as dt
import math
from collections import Counter, defaultdict
from itertools import count

import numpy as np
import pytest
from pyspark.sql import functions as F

from hitmeter.functions.ticks import DAY_MS, HOUR_MS, midnight_ms
from hitmeter.models import abuse, anomalies, forecast, segments
from hitmeter.plans import learning
from hitmeter.sources.tables import (
    ABUSE_REVIEWS,
    LEAK_REVIEWS,
    RECENT_REQUESTS,
    REQUEST_LOG,
)
from tests.support import (
    to_multiset,
    make_log_row,
    read_deduplicated_requests,
    read_records,
    write_tables,
)

FORECAST_DATE = dt.date(2025, 3, 10)
FORECAST_MS = midnight_ms(FORECAST_DATE)
TEST_START_TIME = dt.datetime(2025, 3, 24, tzinfo=dt.UTC)


def area_under_roc(positives, negatives):
    return np.mean((np.sign(np.subtract.outer(positives, negatives)) + 1) / 2)


def test_abuse_scores_labels_and_scores_every_client(spark, data_dir):
    expected = {
        row.client: ("unlabelled", None) for row in read_deduplicated_requests(data_dir)
    }
    expected.pop(None, None)
    reviews = read_records(data_dir, ABUSE_REVIEWS)
    for row in sorted(reviews, key=lambda row: (row.reviewed_at, row.review_id)):
        if row.abusive is not None and row.client in expected:
            expected[row.client] = (
                "train" if row.reviewed_at < TEST_START_TIME else "test",
                row.abusive,
            )
    scored_rows = learning.abuse_scores(spark, data_dir).collect()
    assert Counter(row[:3] for row in scored_rows) == Counter(
        (c, *e) for c, e in expected.items()
    )
    assert all(0 <= row.score <= 1 for row in scored_rows)


@pytest.mark.parametrize("size", ["medium_dir", "large_dir"])
def test_abuse_model_meets_auc_threshold_on_test_split(spark, request, tmp_path, size):
    scored_df = learning.abuse_scores(
        spark, request.getfixturevalue(size), str(tmp_path)
    )
    test_rows = scored_df.filter("data_split = 'test'").collect()
    positive_scores = [row.score for row in test_rows if row.label]
    auc = area_under_roc(
        positive_scores, [row.score for row in test_rows if not row.label]
    )
    assert auc >= 0.75
    metrics = spark.read.parquet(f"{tmp_path}/quality").first()
    assert metrics.test_clients == len(test_rows)
    assert metrics.area_under_roc == pytest.approx(auc, abs=0.005)


def test_held_out_labels_do_not_leak_into_training(spark, medium_dir, tmp_path):
    features_df = abuse.build_client_features(REQUEST_LOG.read(spark, medium_dir))
    reviews_df = ABUSE_REVIEWS.read(spark, medium_dir)
    clients_df = abuse.with_labels(
        features_df, reviews_df, midnight_ms(TEST_START_TIME.date())
    )
    flipped_df = clients_df.withColumn(
        "label", F.col("label") != (F.col("data_split") == "test")
    )
    scores = []
    for name, labelled_df in {"true": clients_df, "flipped": flipped_df}.items():
        abuse.train(labelled_df, f"{tmp_path}/{name}")
        scored_df = abuse.score(labelled_df, f"{tmp_path}/{name}")
        scores.append(dict(scored_df.select("client", "score").collect()))
    assert scores[0] == pytest.approx(scores[1])


def test_single_class_training_data_yields_constant_score(spark, tmp_path):
    log_rows = [
        make_log_row(1, 0, client="a"),
        make_log_row(2, 0, hits=None, client="b"),
    ]
    reviews = [(1, "a", TEST_START_TIME - dt.timedelta(1), False)]
    input_dir = write_tables(tmp_path, {REQUEST_LOG: log_rows, ABUSE_REVIEWS: reviews})
    assert to_multiset(learning.abuse_scores(spark, input_dir), "score") == {
        (1 / 3,): 2
    }


def test_usage_profiles_are_exact(spark, data_dir):
    window_hits_by_client = defaultdict(Counter)
    request_counts = Counter()
    for row in read_deduplicated_requests(data_dir):
        if (
            None not in (row.request_group, row.client, row.event_ms, row.hits)
            and row.hits > 0
        ):
            window_hits_by_client[row.client][row.event_ms // 10_000] += row.hits
            request_counts[row.client] += 1
    segmented_rows = learning.client_usage_segments(spark, data_dir).collect()
    assert Counter(row[:4] for row in segmented_rows) == Counter(
        (client, request_counts[client], window_hits.total(), max(window_hits.values()))
        for client, window_hits in window_hits_by_client.items()
    )
    assert {row.segment for row in segmented_rows} <= {0, 1, 2, 3}


@pytest.mark.parametrize("size", ["medium_dir", "large_dir"])
def test_segments_have_lower_inertia_than_hit_quartiles(spark, request, size):
    segmented_df = learning.client_usage_segments(spark, request.getfixturevalue(size))
    rows = sorted(segmented_df.collect(), key=lambda row: (row.hits, row.client))
    points = np.log([row[1:4] for row in rows])
    labels = np.array([row.segment for row in rows])
    clusters = [points[labels == segment] for segment in range(4)]
    assert all(map(len, clusters))
    distances = [((points - cluster.mean(0)) ** 2).sum(1) for cluster in clusters]
    assert np.mean(np.argmin(distances, 0) == labels) >= 0.95

    def compute_inertia(groups):
        return sum(((group - group.mean(0)) ** 2).sum() for group in groups)

    assert compute_inertia(clusters) < compute_inertia(np.array_split(points, 4))


def test_assigns_new_clients_using_saved_centroids(spark, small_dir, tmp_path):
    learning.client_usage_segments(spark, small_dir, str(tmp_path))
    new_clients_df = spark.createDataFrame(
        [("tiny", 1, 1, 1), ("huge", 10**6, 10**7, 10**4)],
        ["client", *segments.FEATURES],
    )
    assigned_df = segments.assign_segments(
        new_clients_df, spark.read.parquet(f"{tmp_path}/centres")
    )
    assert to_multiset(assigned_df, "client", "segment") == {
        ("tiny", 0): 1,
        ("huge", 3): 1,
    }


def test_identical_clients_form_single_segment(spark, tmp_path):
    input_dir = write_tables(
        tmp_path, {REQUEST_LOG: [make_log_row(n, 0, client=str(n)) for n in range(3)]}
    )
    assert to_multiset(learning.client_usage_segments(spark, input_dir), "segment") == {
        (0,): 3
    }


def hourly_counts(data_dir):
    return Counter(
        (row.request_group, row.arrival_ms // HOUR_MS * HOUR_MS)
        for row in read_deduplicated_requests(data_dir)
        if row.request_group is not None
    )


def test_forecast_covers_every_known_group_and_hour(spark, data_dir):
    counts = hourly_counts(data_dir)
    groups = {group for group, hour_ms in counts if hour_ms < FORECAST_MS}
    forecasts = learning.load_forecast(spark, data_dir).collect()
    assert Counter(row[:3] for row in forecasts) == Counter(
        (group, hour_ms, counts[group, hour_ms])
        for group in groups
        for hour_ms in range(FORECAST_MS, FORECAST_MS + DAY_MS, HOUR_MS)
    )
    assert all(0 <= row.forecast_requests < math.inf for row in forecasts)


@pytest.mark.parametrize("size", ["medium_dir", "large_dir"])
def test_forecast_outperforms_both_baselines(spark, request, tmp_path, size):
    input_dir = request.getfixturevalue(size)
    counts = hourly_counts(input_dir)
    errors = Counter()
    lookback_hours = range(FORECAST_MS - 14 * DAY_MS, FORECAST_MS, HOUR_MS)
    forecast_df = learning.load_forecast(spark, input_dir, str(tmp_path))
    for group, hour_ms, actual, predicted in forecast_df.collect():
        errors["forecast_requests"] += (predicted - actual) ** 2
        errors["day_before"] += (counts[group, hour_ms - DAY_MS] - actual) ** 2
        errors["fortnight_mean"] += (
            np.mean([counts[group, ts] for ts in lookback_hours]) - actual
        ) ** 2
    assert min(errors, key=errors.get) == "forecast_requests"
    metrics_df = spark.read.parquet(f"{tmp_path}/errors").select(
        "method", "squared_error"
    )
    assert dict(metrics_df.collect()) == pytest.approx(dict(errors))


def test_forecast_uses_only_data_before_target_date(spark, small_dir):
    hourly_df = forecast.count_hourly_requests(REQUEST_LOG.read(spark, small_dir))

    def forecast_from(input_df):
        rows = forecast.forecast_day(input_df, FORECAST_DATE).collect()
        return {(row.request_group, row.hour_ms): row.forecast_requests for row in rows}

    history_df = hourly_df.filter(F.col("hour_ms") < FORECAST_MS)
    assert forecast_from(hourly_df) == pytest.approx(forecast_from(history_df))


def test_forecast_preserves_per_group_seasonality(spark):
    rows = [
        (group, FORECAST_MS - days_ago * DAY_MS + hour * HOUR_MS, requests)
        for days_ago in range(1, 15)
        for group, hour, requests in [("office", 14, 900), ("nightly", 2, 100)]
    ]
    hourly_df = spark.createDataFrame(rows, ["request_group", "hour_ms", "requests"])
    peak_hours_df = forecast.forecast_day(hourly_df, FORECAST_DATE).filter(
        "forecast_requests > 0.5"
    )
    assert to_multiset(
        peak_hours_df, "request_group", "hour_ms", F.round("forecast_requests")
    ) == {
        ("office", FORECAST_MS + 14 * HOUR_MS, 900): 1,
        ("nightly", FORECAST_MS + 2 * HOUR_MS, 100): 1,
    }


def test_forecast_uses_history_of_any_age(spark):
    rows = [
        ("dormant", FORECAST_MS - days_ago * DAY_MS + hour * HOUR_MS, 100)
        for days_ago in range(57, 90)
        for hour in range(24)
    ]
    hourly_df = spark.createDataFrame(rows, ["request_group", "hour_ms", "requests"])
    forecast_df = forecast.forecast_day(hourly_df, FORECAST_DATE)
    assert to_multiset(forecast_df, F.round("forecast_requests")) == {(100,): 24}


def test_anomaly_scoring_keeps_empty_client_and_drops_null_client(spark):
    rows = [make_log_row(1, 0, client=""), make_log_row(2, 0, client=None)]
    scored_df = anomalies.score_daily_anomalies(
        spark.createDataFrame(rows, REQUEST_LOG.schema)
    )
    assert to_multiset(scored_df, "client", "place") == {("", 1): 1}


def test_every_client_day_is_ranked(spark, data_dir):
    requests = [
        row for row in read_deduplicated_requests(data_dir) if row.client is not None
    ]
    daily_counts = Counter((row.client, row.arrival_ms // DAY_MS) for row in requests)
    ranked_rows = learning.unusual_client_days(spark, data_dir).collect()
    assert len(ranked_rows) == len(daily_counts)
    assert {
        (r.client, midnight_ms(r.usage_date) // DAY_MS): r.requests for r in ranked_rows
    } == daily_counts
    scores = np.array([row.score for row in ranked_rows])
    assert all(row.place == 1 + (scores > row.score).sum() for row in ranked_rows)


def test_stolen_key_days_rank_as_most_anomalous(spark, medium_dir):
    log_df = REQUEST_LOG.read(spark, medium_dir)
    candidates_df = anomalies.score_daily_anomalies(log_df).filter(
        "other_days >= 5 AND requests <= 40"
    )
    attack_dates = dict(sorted(candidates_df.select("client", "usage_date").collect()))
    attack_dates = dict(list(attack_dates.items())[::6])
    # Simulate stolen keys by adding night-time requests from a new address to normal traffic.
    new_ids = count(-1, -1)
    attack_rows = [
        make_log_row(
            next(new_ids),
            midnight_ms(date) + HOUR_MS,
            5,
            client,
            "export",
            "annex",
            address,
        )
        for client, date in attack_dates.items()
        for address in [f"thief of {client}"] * 200
    ]
    combined_df = log_df.unionByName(
        spark.createDataFrame(attack_rows, REQUEST_LOG.schema)
    )
    scores = {True: [], False: []}
    for row in anomalies.score_daily_anomalies(combined_df).collect():
        scores[attack_dates.get(row.client) == row.usage_date].append(row.score)
    assert len(scores[True]) >= 10
    assert area_under_roc(scores[True], scores[False]) >= 0.95


def test_leaked_key_scores_meet_auc_threshold(spark, medium_dir, tmp_path):
    scores = defaultdict(list)
    for row in learning.leaked_key_days(spark, medium_dir, str(tmp_path)).collect():
        scores[row.leaked].append(row.score)
    auc = area_under_roc(scores[True], scores[False])
    assert auc >= 0.8
    assert spark.read.parquet(
        f"{tmp_path}/quality"
    ).first().area_under_roc == pytest.approx(auc)


def test_only_requests_from_new_addresses_are_suspicious(spark, tmp_path):
    attack_row = make_log_row(3, DAY_MS, site="annex", group=None, address="elsewhere")
    recent_rows = [
        make_log_row(1, DAY_MS, site="annex", address="home"),
        make_log_row(2, DAY_MS),
        attack_row,
        attack_row,
    ]
    recent_rows += [
        make_log_row(4, DAY_MS, client=name, address="home")
        for name in ("newcomer", None)
    ]
    reviews = [
        (review_id, "c", DAY_MS, leaked)
        for review_id, leaked in enumerate([False, True, None])
    ]
    tables = {
        REQUEST_LOG: [make_log_row(0, 0, address="home")],
        RECENT_REQUESTS: recent_rows,
    }
    scored_df = learning.leaked_key_days(
        spark, write_tables(tmp_path, tables | {LEAK_REVIEWS: reviews})
    )
    assert sorted(to_multiset(scored_df.drop("usage_date"))) == [
        ("c", 3, 1, 1, 0, 1, pytest.approx(2 * math.log(2) / 3), True),
        ("newcomer", 1, 1, 1, 1, 0, 0, None),
    ]
