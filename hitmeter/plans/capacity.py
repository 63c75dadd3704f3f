"""Capacity planning jobs for the meter and its store."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from hitmeter.operators import capacity
from hitmeter.operators.admission import get_valid_requests
from hitmeter.plans.metering import project_hits
from hitmeter.settings import DEFAULT_SETTINGS, MeterSettings
from hitmeter.sources.tables import REQUEST_MESSAGES


def peak_usage_per_key(
    spark: SparkSession, data_dir: str, settings: MeterSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each key's peak count, peak time and number of active ticks."""
    return capacity.peak_usage(project_hits(spark, data_dir, settings), settings)


def top_keys_per_tick(
    spark: SparkSession,
    data_dir: str,
    places: int = 10,
    settings: MeterSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Rank the top keys by hit count at each tick, with their share of the load."""
    return capacity.top_keys(project_hits(spark, data_dir, settings), settings, places)


def group_usage_per_tick(
    spark: SparkSession, data_dir: str, settings: MeterSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the load and number of active keys per request group and tick."""
    return capacity.group_usage(project_hits(spark, data_dir, settings), settings)


def store_write_load(
    spark: SparkSession, data_dir: str, settings: MeterSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count store writes per tick by type, including those that leave the count unchanged."""
    return capacity.store_write_load(project_hits(spark, data_dir, settings), settings)


def window_size_sweep(
    spark: SparkSession,
    data_dir: str,
    windows_ms: Sequence[int] = capacity.CANDIDATE_WINDOWS_MS,
    settings: MeterSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compare window sizes by dropped stale messages, store writes and peak count."""
    requests = get_valid_requests(REQUEST_MESSAGES.read(spark, data_dir), settings)
    return capacity.compare_windows(requests, windows_ms, settings.slide_ms)
