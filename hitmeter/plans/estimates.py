"""Approximation jobs that accept a known error in exchange for bounded memory or storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hitmeter.files import write_and_read
from hitmeter.operators import sketches
from hitmeter.plans.metering import project_hits
from hitmeter.scratch import new_output_path
from hitmeter.settings import DEFAULT_SETTINGS, MeterSettings
from hitmeter.sources.tables import API_ACCOUNTS, REQUEST_LOG, REQUEST_MESSAGES


def approx_active_keys(
    spark: SparkSession, data_dir: str, settings: MeterSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate the number of active keys per tick, for sizing the meter's state and the store."""
    return sketches.estimate_active_keys(
        project_hits(spark, data_dir, settings), settings
    )


def approx_client_reach(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate daily and weekly distinct clients per group, and write `<output>/sketches`."""
    output = output or new_output_path(spark, "reach")
    daily_sketches = sketches.build_daily_client_sketches(
        REQUEST_LOG.read(spark, data_dir)
    )
    return sketches.estimate_distinct_clients(
        write_and_read(daily_sketches, f"{output}/sketches")
    )


def approx_heavy_keys(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find the topic's heavy-hitter keys in each five-minute window."""
    return sketches.find_heavy_hitters(
        REQUEST_MESSAGES.read(spark, data_dir), share=share
    )


def approx_count_quantiles(
    spark: SparkSession, data_dir: str, settings: MeterSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate quantiles of counter values per group to help tune rate limits."""
    return sketches.estimate_count_quantiles(
        project_hits(spark, data_dir, settings), settings
    )


def approx_client_usage(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate an upper bound on usage per account from a fixed-size sketch in `<output>/cells`."""
    output = output or new_output_path(spark, "usage-sketch")
    sketch = sketches.UsageSketch()
    cells = write_and_read(
        sketch.build(REQUEST_LOG.read(spark, data_dir)), f"{output}/cells"
    )
    return sketch.estimate(cells, API_ACCOUNTS.read(spark, data_dir))


def weighted_request_sample(
    spark: SparkSession, data_dir: str, certain_hits: int = 25
) -> DataFrame:
    """Downsample the log for long-term retention, with weights for unbiased usage estimates."""
    return sketches.sample_by_weight(REQUEST_LOG.read(spark, data_dir), certain_hits)
