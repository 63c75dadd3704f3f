"""Tests that every job expressible in SQL exactly matches its reference query."""

import pytest

from hitmeter.plans import (
    capacity,
    capacity_sql,
    connections,
    connections_sql,
    delivery,
    delivery_sql,
    limits,
    limits_sql,
    messages,
    messages_sql,
    metering,
    metering_sql,
    store,
    store_sql,
    streams,
    streams_sql,
    usage,
    usage_sql,
)
from tests.support import assert_matches_sql, fetch_sql_rows

SQL_BY_JOB = {
    messages.encode_requests: messages_sql.ENCODED_REQUESTS_SQL,
    messages.publish_multi_group_calls: messages_sql.CALL_MESSAGES_SQL,
    messages.parse_requests: messages_sql.PARSED_REQUESTS_SQL,
    metering.assign_batches: metering_sql.BATCHED_MESSAGES_SQL,
    metering.drop_stale: metering_sql.ACCEPTED_MESSAGES_SQL,
    metering.project_hits: metering_sql.ACCEPTED_HITS_SQL,
    metering.sliding_sum: metering_sql.SLIDING_SUMS_SQL,
    metering.active_keys: metering_sql.ZERO_MARKERS_SQL,
    metering.union_zero_markers: metering_sql.HITS_AND_MARKERS_SQL,
    metering.usage_counts: metering_sql.USAGE_COUNTS_SQL,
    metering.site_keys: metering_sql.SITE_KEYS_SQL,
    metering.counter_documents: metering_sql.COUNTER_DOCUMENTS_SQL,
    metering.upsert_counters: metering_sql.COUNTER_UPSERTS_SQL,
    metering.delete_counters: metering_sql.COUNTER_DELETES_SQL,
    metering.changed_counters_only: metering_sql.NECESSARY_WRITES_SQL,
    metering.meter_sites_from_settings: metering_sql.SITE_CHANGES_SQL,
    metering.backfill_counter_log: metering_sql.BACKFILLED_CHANGES_SQL,
    streams.meter_requests_stream: metering_sql.COUNTER_CHANGES_SQL,
    streams.stream_usage: metering_sql.USAGE_COUNTS_SQL,
    streams.write_counters: streams_sql.FINAL_STORE_SQL,
    streams.resume_usage: metering_sql.USAGE_COUNTS_SQL,
    streams.resume_with_new_window: streams_sql.COUNTS_ACROSS_WINDOW_CHANGE_SQL,
    streams.merge_sources: streams_sql.MERGED_BATCHES_SQL,
    streams.stream_batch_health: streams_sql.BATCH_HEALTH_SQL,
    streams.stream_limit_alerts: streams_sql.LIMIT_ALERTS_SQL,
    streams.stream_usage_sessions: streams_sql.USAGE_SESSIONS_SQL,
    streams.stream_unreported_checks: streams_sql.UNREPORTED_CALLS_SQL,
    streams.stream_dedup_usage: streams_sql.DEDUPLICATED_SUMS_SQL,
    streams.stream_event_time_usage: streams_sql.MINUTE_USAGE_SQL,
    streams.stream_cross_site_view: streams_sql.CROSS_SITE_VIEW_SQL,
    connections.resume_consumer_group: connections_sql.CONSUMED_BY_RUN_SQL,
    connections.stream_calls_to_store: connections_sql.WRITES_FOR_CALLS_SQL,
    capacity.peak_usage_per_key: capacity_sql.PEAK_USAGE_SQL,
    capacity.top_keys_per_tick: capacity_sql.TOP_KEYS_SQL,
    capacity.group_usage_per_tick: capacity_sql.GROUP_USAGE_SQL,
    capacity.store_write_load: capacity_sql.STORE_WRITE_LOAD_SQL,
    capacity.window_size_sweep: capacity_sql.WINDOW_COMPARISON_SQL,
    delivery.lateness_profile: delivery_sql.LATENESS_PROFILE_SQL,
    delivery.stale_loss_by_key: delivery_sql.STALE_LOSS_SQL,
    delivery.arrival_vs_event_drift: delivery_sql.METERING_DRIFT_SQL,
    delivery.redelivery_overcount: delivery_sql.OVERCOUNT_SQL,
    delivery.offset_gaps: delivery_sql.OFFSET_GAPS_SQL,
    delivery.receiver_stalls: delivery_sql.RECEIVER_STALLS_SQL,
    store.counters_as_of: store_sql.SNAPSHOTS_SQL,
    store.cross_site_totals: store_sql.CROSS_SITE_TOTALS_SQL,
    store.counter_lifetimes: store_sql.LIFETIMES_SQL,
    store.meter_outages: store_sql.OUTAGES_SQL,
    store.compact_counter_log: store_sql.COMPACTED_HISTORY_SQL,
    store.merge_counter_writes: store_sql.MERGED_STORE_SQL,
    store.sweep_counter_store: store_sql.STORE_AUDIT_SQL,
    store.counter_lookups: store_sql.COUNTER_LOOKUPS_SQL,
    store.stale_view_reads: store_sql.STALE_READS_SQL,
    store.limit_decisions: store_sql.LIMIT_DECISIONS_SQL,
    usage.long_window_usage: usage_sql.ROLLING_DAY_COUNTS_SQL,
    usage.multi_window_usage: usage_sql.TRAILING_USAGE_SQL,
    usage.usage_rollup: usage_sql.USAGE_ROLLUP_SQL,
    usage.usage_spikes: usage_sql.USAGE_SPIKES_SQL,
    usage.account_tree_usage: usage_sql.ACCOUNT_TREE_USAGE_SQL,
    limits.usage_without_limit: limits_sql.UNCOVERED_USAGE_SQL,
    limits.limit_breach_episodes: limits_sql.BREACH_EPISODES_SQL,
    limits.retry_after_times: limits_sql.RETRY_AFTER_SQL,
    limits.cross_site_breaches: limits_sql.CROSS_SITE_BREACHES_SQL,
    limits.limit_what_if: limits_sql.TRIAL_LIMITS_SQL,
    limits.recommend_limits: limits_sql.RECOMMENDED_LIMITS_SQL,
    limits.daily_quota_exhaustion: limits_sql.QUOTA_EXHAUSTION_SQL,
    limits.fair_share_shedding: limits_sql.FAIR_SHARES_SQL,
}


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, data_dir, job):
    assert_matches_sql(job(spark, data_dir), data_dir, SQL_BY_JOB[job])


def test_every_reference_query_returns_rows_on_edge_case_data(awkward_dir):
    assert [
        job
        for job, sql in SQL_BY_JOB.items()
        if not fetch_sql_rows(awkward_dir, sql).num_rows
    ] == []
