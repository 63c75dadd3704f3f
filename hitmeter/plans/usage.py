"""Client usage reporting jobs over the archived request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hitmeter.functions.ticks import DAY_MS
from hitmeter.operators import graphs, usage
from hitmeter.operators.request_log import (
    PAIR_COLUMNS,
    batch_by_event_time,
    get_valid_requests,
)
from hitmeter.operators.windows import compute_count_changes
from hitmeter.settings import MeterSettings
from hitmeter.sources.tables import API_ACCOUNTS, REQUEST_LOG

ROLLING_DAY_SETTINGS = MeterSettings(window_ms=DAY_MS)


def long_window_usage(
    spark: SparkSession, data_dir: str, settings: MeterSettings = ROLLING_DAY_SETTINGS
) -> DataFrame:
    """Compute rolling 24-hour usage at the default slide, emitting a row when a count changes."""
    requests = batch_by_event_time(
        get_valid_requests(REQUEST_LOG.read(spark, data_dir)), settings
    )
    return compute_count_changes(requests, settings, PAIR_COLUMNS)


def multi_window_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing 1s, 10s, 1m and 1h usage for each request's (group, client) pair."""
    return usage.compute_trailing_usage(
        get_valid_requests(REQUEST_LOG.read(spark, data_dir))
    )


def usage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report requests, hits and distinct clients by day, site and group, with all subtotals."""
    return usage.roll_up_usage(
        get_valid_requests(REQUEST_LOG.read(spark, data_dir), "site")
    )


def usage_spikes(spark: SparkSession, data_dir: str, deviations: int = 3) -> DataFrame:
    """Flag the hours in which a client's usage spikes above its trailing one-week baseline."""
    requests = get_valid_requests(REQUEST_LOG.read(spark, data_dir))
    return usage.detect_usage_spikes(requests, deviations=deviations)


def account_tree_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up usage through sub-accounts and resellers to get organisation-level totals."""
    accounts = API_ACCOUNTS.read(spark, data_dir)
    return graphs.account_tree_usage(accounts, REQUEST_LOG.read(spark, data_dir))


def linked_client_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster clients by shared addresses to detect a caller spreading usage over many keys."""
    return graphs.cluster_linked_clients(REQUEST_LOG.read(spark, data_dir))
