"""Jobs that evaluate logged traffic against rate limits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from hitmeter.operators import limits
from hitmeter.operators.enforcement import enforce_sliding_limit
from hitmeter.operators.request_log import get_valid_requests
from hitmeter.settings import DEFAULT_SETTINGS, MeterSettings
from hitmeter.sources.tables import API_ACCOUNTS, RATE_LIMITS, REQUEST_LOG


def usage_without_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find traffic that no limit covers: anonymous callers, unknown accounts, missing limits."""
    tables = (REQUEST_LOG, API_ACCOUNTS, RATE_LIMITS)
    return limits.find_uncovered_usage(
        *(table.read(spark, data_dir) for table in tables)
    )


def limit_breach_episodes(
    spark: SparkSession, data_dir: str, settings: MeterSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """List the intervals during which a client exceeded its rate limit for a request group."""
    return limits.find_breach_episodes(*_load_inputs(spark, data_dir), settings)


def retry_after_times(
    spark: SparkSession, data_dir: str, settings: MeterSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the retry-after delay for each client that exceeds its limit."""
    return limits.compute_retry_after(*_load_inputs(spark, data_dir), settings)


def cross_site_breaches(
    spark: SparkSession, data_dir: str, settings: MeterSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find clients that exceed a limit across all sites combined but not at any single site."""
    return limits.find_cross_site_breaches(
        *_load_inputs(spark, data_dir, "site"), settings
    )


def limit_what_if(
    spark: SparkSession,
    data_dir: str,
    percents: Sequence[int] = limits.CANDIDATE_PERCENTS,
    settings: MeterSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Count the clients that would have exceeded lower or higher limits."""
    return limits.simulate_scaled_limits(
        *_load_inputs(spark, data_dir), percents, settings
    )


def recommend_limits(
    spark: SparkSession, data_dir: str, settings: MeterSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Recommend a limit per request group and tier based on observed peak client usage."""
    return limits.recommended_limits(*_load_inputs(spark, data_dir), settings)


def daily_quota_exhaustion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the first request that exceeded a client's daily quota and report subsequent usage."""
    return limits.find_quota_exhaustion(*_load_inputs(spark, data_dir))


def sliding_limiter_replay(
    spark: SparkSession, data_dir: str, settings: MeterSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Replay logged requests through a sliding-window rate limiter and return its decisions."""
    return enforce_sliding_limit(*_load_inputs(spark, data_dir), settings.window_ms)


def fair_share_shedding(
    spark: SparkSession, data_dir: str, kept_share: float = 0.8
) -> DataFrame:
    """Find the per-client cap that sheds a group's hourly load from only its heaviest clients."""
    return limits.compute_fair_shares(
        get_valid_requests(REQUEST_LOG.read(spark, data_dir)), kept_share
    )


def _load_inputs(
    spark: SparkSession, data_dir: str, *also: str
) -> tuple[DataFrame, ...]:
    """Load the valid requests, accounts and rate limits."""
    requests = get_valid_requests(REQUEST_LOG.read(spark, data_dir), *also)
    return (
        requests,
        API_ACCOUNTS.read(spark, data_dir),
        RATE_LIMITS.read(spark, data_dir),
    )
