"""Jobs that audit message delivery to the meter."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hitmeter.operators import delivery
from hitmeter.settings import DEFAULT_SETTINGS, MeterSettings
from hitmeter.sources.tables import REQUEST_MESSAGES


def lateness_profile(
    spark: SparkSession, data_dir: str, settings: MeterSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Profile lateness per receiver and minute to check whether the window is long enough."""
    return delivery.lateness_profile(REQUEST_MESSAGES.read(spark, data_dir), settings)


def stale_loss_by_key(
    spark: SparkSession, data_dir: str, settings: MeterSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find keys whose usage is undercounted because their messages are dropped as stale."""
    return delivery.stale_loss(REQUEST_MESSAGES.read(spark, data_dir), settings)


def arrival_vs_event_drift(
    spark: SparkSession, data_dir: str, settings: MeterSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report differences between arrival-time and event-time window counts."""
    return delivery.metering_drift(REQUEST_MESSAGES.read(spark, data_dir), settings)


def redelivery_overcount(
    spark: SparkSession, data_dir: str, settings: MeterSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Measure overcounting per key caused by redeliveries and producer retries."""
    return delivery.overcount(REQUEST_MESSAGES.read(spark, data_dir), settings)


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect lost messages by finding offset ranges that no receiver delivered."""
    return delivery.offset_gaps(REQUEST_MESSAGES.read(spark, data_dir))


def receiver_stalls(
    spark: SparkSession, data_dir: str, settings: MeterSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find receiver stalls longer than one window and count the stale messages in each backlog."""
    return delivery.receiver_stalls(REQUEST_MESSAGES.read(spark, data_dir), settings)
