"""Tests that approximate results stay within their error bounds."""

import datetime as dt
import math
from collections import Counter, defaultdict
from itertools import product

import pytest
from pyspark.sql import functions as F

from hitmeter.operators import sketches
from hitmeter.plans import estimates
from hitmeter.plans.common_sql import COUNTS_CTE, utc_date
from hitmeter.sources.tables import API_ACCOUNTS, REQUEST_LOG, REQUEST_MESSAGES
from tests.support import (
    to_multiset,
    read_deduplicated_requests,
    read_records,
    sql_rows,
)


def is_close(estimate, exact):
    return estimate >= 1 and abs(estimate - exact) <= max(2, 0.05 * exact)


def test_approx_active_keys_is_within_error_bound(spark, data_dir):
    query = f"WITH {COUNTS_CTE} SELECT tick_ms, count(*) FROM markers GROUP BY tick_ms"
    exact = dict(sql_rows(data_dir, query))
    estimated = estimates.approx_active_keys(spark, data_dir).collect()
    assert sorted(row.tick_ms for row in estimated) == sorted(exact)
    assert all(is_close(key_count, exact[tick_ms]) for tick_ms, key_count in estimated)


def test_active_key_estimate_is_accurate_at_high_cardinality(spark):
    columns = ("string(id) AS tracking_key", "id % 2 * 2000 AS batch_ms")
    requests_df = spark.range(600_000).selectExpr(*columns)
    estimated = dict(sketches.estimate_active_keys(requests_df).collect())
    assert is_close(estimated[0], 300_000)
    assert is_close(estimated[2_000], 600_000)


def test_approx_client_reach_is_within_error_bound(spark, data_dir):
    clients = defaultdict(set)
    query = f"SELECT request_group, {utc_date('event_ms')}, client FROM request_log"
    for group, date, client in (
        row for row in sql_rows(data_dir, query) if None not in row
    ):
        clients[group, date].add(client)
    estimated = estimates.approx_client_reach(spark, data_dir).collect()
    assert sorted(row[:2] for row in estimated) == sorted(clients)
    for group, date, daily_estimate, weekly_estimate in estimated:
        weekly_clients = set().union(
            *(clients[group, date - dt.timedelta(days_ago)] for days_ago in range(7))
        )
        assert is_close(daily_estimate, len(clients[group, date]))
        assert is_close(weekly_estimate, len(weekly_clients))


def test_approx_heavy_keys_is_within_error_bound(spark, data_dir):
    counts_by_period = defaultdict(Counter)
    for row in read_records(data_dir, REQUEST_MESSAGES):
        if row.tracking_key is not None:
            counts_by_period[row.arrival_ms // 300_000 * 300_000][row.tracking_key] += 1
    estimated = estimates.approx_heavy_keys(spark, data_dir).collect()
    for period_ms, key, estimate, total in estimated:
        assert total == counts_by_period[period_ms].total()
        assert counts_by_period[period_ms][key] >= 0.005 * total
        assert abs(estimate - counts_by_period[period_ms][key]) <= 0.005 * total
    for period_ms, key_counts in counts_by_period.items():
        total = key_counts.total()
        heavy_hitters = {
            key for key, count in key_counts.items() if count >= 0.01 * total
        }
        assert heavy_hitters <= {
            row.tracking_key for row in estimated if row.period_ms == period_ms
        }


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = F.col("id") % 1_000
    key = F.when(bucket < 10, "heavy").when(bucket < 14, "light").otherwise(F.hex("id"))
    messages_df = spark.range(200_000).select(
        key.alias("tracking_key"), F.lit(0).alias("arrival_ms")
    )
    (heavy_hitter,) = sketches.find_heavy_hitters(messages_df).collect()
    assert heavy_hitter.tracking_key == "heavy"
    assert heavy_hitter.estimated_messages == pytest.approx(2_000, abs=200)


def test_approx_count_quantiles_is_within_rank_error_bound(spark, data_dir):
    counts_by_group = defaultdict(list)
    for key, _, count in sql_rows(data_dir, f"WITH {COUNTS_CTE} SELECT * FROM sums"):
        if count and ":" in key:
            counts_by_group[key.split(":")[0]].append(count)
    estimated = estimates.approx_count_quantiles(spark, data_dir).collect()
    assert sorted(row[:2] for row in estimated) == sorted(
        product(counts_by_group, (50, 90, 99))
    )
    for group, percentile, estimate in estimated:
        counts = counts_by_group[group]
        assert estimate in counts
        assert sum(n < estimate for n in counts) <= (percentile / 100 + 0.005) * len(
            counts
        )
        assert sum(n <= estimate for n in counts) >= (percentile / 100 - 0.005) * len(
            counts
        )


def get_charged_hits(data_dir):
    hits = Counter()
    for row in read_deduplicated_requests(data_dir):
        if row.client is not None:
            hits[row.client] += max(row.hits or 0, 0)
    return hits


def test_approx_client_usage_is_within_error_bound(spark, data_dir):
    exact = get_charged_hits(data_dir)
    estimated = estimates.approx_client_usage(spark, data_dir).collect()
    accounts = read_records(data_dir, API_ACCOUNTS)
    assert sorted(row.client for row in estimated) == sorted(
        row.client for row in accounts
    )
    errors = [hits - exact[client] for client, hits in estimated]
    assert all(error >= 0 for error in errors)
    assert sum(error > 0.0001 * exact.total() for error in errors) <= 0.01 * len(errors)


def test_saturated_usage_sketch_has_fixed_size_and_never_underestimates(
    spark, medium_dir
):
    sketch = sketches.UsageSketch(depth=3, width=32)
    exact = get_charged_hits(medium_dir)
    cells_df = sketch.build(REQUEST_LOG.read(spark, medium_dir))
    assert cells_df.count() == 3 * 32
    estimated = sketch.estimate(
        cells_df, API_ACCOUNTS.read(spark, medium_dir)
    ).collect()
    assert all(hits >= exact[client] for client, hits in estimated)


@pytest.mark.parametrize(
    "job", [estimates.approx_client_reach, estimates.approx_client_usage]
)
def test_estimates_are_computed_from_persisted_sketch(spark, small_dir, tmp_path, job):
    files = job(spark, small_dir, str(tmp_path)).inputFiles()
    assert any(str(tmp_path) in path for path in files)
    assert not any(REQUEST_LOG.name in path for path in files)


def test_weighted_sample_estimates_totals_within_error_bound(spark, data_dir):
    requests = [row for row in read_deduplicated_requests(data_dir) if row.hits]
    sample = estimates.weighted_request_sample(spark, data_dir).collect()
    sample_by_id = {row.request_id: row for row in sample}
    assert len(sample_by_id) == len(sample)
    assert set(sample_by_id) <= {row.request_id for row in requests}
    errors, variances = Counter(), Counter()
    for row in requests:
        probability = min(1, abs(row.hits) / 25)
        is_sampled = row.request_id in sample_by_id
        assert is_sampled or probability < 1
        if is_sampled:
            expected = (
                row.request_group,
                row.client,
                row.hits,
                pytest.approx(1 / probability),
            )
            assert sample_by_id[row.request_id][1:] == expected
        for subset in ("all", (row.request_group,)):
            errors[subset] += row.hits * (is_sampled / probability - 1)
            variances[subset] += row.hits**2 * (1 - probability) / probability
    assert all(
        abs(errors[subset]) <= 150 + 5 * math.sqrt(variances[subset])
        for subset in errors
    )


def test_weighted_sample_is_independent_of_row_order(spark, small_dir):
    log_df = REQUEST_LOG.read(spark, small_dir)
    reordered_df = log_df.repartition(5, "client").sortWithinPartitions(
        F.desc("arrival_ms")
    )
    assert to_multiset(sketches.sample_by_weight(log_df)) == to_multiset(
        sketches.sample_by_weight(reordered_df)
    )
