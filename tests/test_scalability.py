"""Scalability tests for physical plans and hot-key skew handling."""

import re

import pytest
from pyspark.sql import functions as F

from hitmeter.operators.groups import with_group_totals
from hitmeter.operators.windows import (
    MIN_STEPS_PER_SPAN,
    compute_count_intervals,
    partition_by_time_span,
)
from hitmeter.plans import capacity, delivery, limits, messages, metering, store, usage
from hitmeter.streaming import deduplication

JOBS_WITH_JOINS = [
    capacity.top_keys_per_tick,
    capacity.window_size_sweep,
    delivery.receiver_stalls,
    limits.cross_site_breaches,
    limits.daily_quota_exhaustion,
    limits.limit_breach_episodes,
    limits.limit_what_if,
    limits.usage_without_limit,
    store.counter_lookups,
    store.limit_decisions,
    store.meter_outages,
    store.stale_view_reads,
    usage.multi_window_usage,
]


@pytest.fixture
def big_tables(spark):
    """Return a session that mimics large tables by disabling auto-broadcast and AQE coalescing."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 8)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.maxMetadataStringLength", 1_000)
    return session


@pytest.fixture
def plan_of(big_tables, small_dir, capsys):
    def explain(job):
        job(big_tables, small_dir).explain()
        return capsys.readouterr().out

    return explain


def largest_share(df):
    partition_sizes = [
        row[1] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_usage_counts_prunes_columns_parses_once_and_aggregates_before_shuffle(plan_of):
    plan = plan_of(metering.usage_counts)
    assert re.findall("ReadSchema: (.*)", plan) == [
        "struct<tracking_key:string,payload:string,arrival_ms:bigint>"
    ]
    assert plan.count("RLIKE") == 1
    assert plan.count("Exchange") == 1
    assert "partial_sum" in plan.rpartition("Exchange")[2]


def test_valid_and_quarantined_requests_are_parsed_in_one_pass(
    spark, small_dir, monkeypatch, capsys
):
    def explain_without_writing(df, *_):
        df.explain()
        return df

    monkeypatch.setattr(messages, "write_and_read", explain_without_writing)
    messages.parse_requests(spark, small_dir)
    plans = capsys.readouterr().out
    assert plans.count("FileScan") == plans.count("Generate") == 1


def test_counters_as_of_uses_one_lead_window_and_prunes_block_boundary_scan(plan_of):
    plan = plan_of(store.counters_as_of)
    assert plan.count("Window [lead(") == 1
    assert "struct<doc_id:string,tick_ms:bigint>" in re.findall(
        "ReadSchema: (.*)", plan
    )


@pytest.mark.parametrize("job", [store.counter_lookups, store.limit_decisions])
def test_lookups_explode_calls_once_and_push_down_tick_filter(plan_of, job):
    plan = plan_of(job)
    assert "asks" not in plan
    assert re.search(r"PushedFilters: .*LessThanOrEqual\(tick_ms", plan)


def test_top_keys_applies_partial_limit_before_shuffle(plan_of):
    assert re.search("WindowGroupLimit.*Partial", plan_of(capacity.top_keys_per_tick))


def test_not_null_filter_is_pushed_down(plan_of):
    assert re.search(
        r"PushedFilters: .*IsNotNull\(event_ms\)", plan_of(usage.long_window_usage)
    )


@pytest.mark.parametrize("job", JOBS_WITH_JOINS, ids=lambda job: job.__name__)
def test_job_uses_equi_joins_without_forced_broadcast(plan_of, job):
    assert not re.findall("Cartesian|NestedLoop|Broadcast|Python", plan_of(job))


def test_hot_key_is_spread_across_partitions_with_low_replication(big_tables):
    num_ticks = 100 * MIN_STEPS_PER_SPAN
    batches_df = big_tables.range(num_ticks).select(F.lit("hot").alias("key"), "id")
    partitioned_df = partition_by_time_span(
        batches_df, ["key"], "id", reach_ms=14, step_ms=1
    )
    assert largest_share(partitioned_df) < 0.25
    assert partitioned_df.count() < 1.01 * num_ticks


def test_group_totals_spread_skewed_group_across_partitions(big_tables):
    df = big_tables.range(30_000).withColumn("group", F.least(F.col("id"), F.lit(3)))
    totals_df = with_group_totals(df, ["group"], "id", {"size": (F.sum, F.lit(1))})
    assert largest_share(totals_df) < 0.3
    assert totals_df.filter("size = 29997").count() == 29_997


def test_deduplication_spreads_hot_key_across_partitions(big_tables):
    constant_columns = {name: F.lit(0) for name in deduplication.MESSAGE_COLUMNS}
    messages_df = big_tables.range(500_000).withColumns(
        {
            **constant_columns,
            "message_offset": F.col("id") % 400_000,
            "batch_ms": F.col("id"),
        }
    )
    deduplicated_df = deduplication._keep_earliest_copy(messages_df)
    assert largest_share(deduplicated_df) < 0.25
    assert deduplicated_df.agg(F.count("*"), F.max("batch_ms")).first() == (
        400_000,
        399_999,
    )


def test_count_intervals_do_not_coalesce_shuffle_partitions(spark):
    requests_df = spark.range(100).selectExpr(
        "id AS tracking_key", "0L AS batch_ms", "1L AS hits"
    )
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert compute_count_intervals(requests_df).rdd.getNumPartitions() == num_partitions


def test_window_sweep_shares_per_key_aggregation_across_window_sizes(plan_of):
    grouping_keys = re.findall(
        r"Aggregate\(keys=\[(.*?)\]", plan_of(capacity.window_size_sweep)
    )
    per_key_groupings = [keys for keys in grouping_keys if "tracking_key" in keys]
    assert per_key_groupings and not any(
        "window_ms" in keys for keys in per_key_groupings
    )


def test_window_sweep_replicates_batches_only_after_per_key_shuffles(plan_of):
    shuffles = re.findall("Exchange (.*)", plan_of(capacity.window_size_sweep))
    per_key_shuffles = [keys for keys in shuffles if "tracking_key" in keys]
    assert len(per_key_shuffles) == 2 and not any(
        "window_ms" in keys for keys in per_key_shuffles
    )
