"""Batch jobs for the metering pipeline, one per stage, from admission to counter documents."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitmeter.files import write_and_read
from hitmeter.functions.documents import DELETE, UPSERT
from hitmeter.operators import admission, counters, sites, windows
from hitmeter.operators.request_log import filter_incomplete_requests
from hitmeter.scratch import new_output_path
from hitmeter.settings import DEFAULT_SETTINGS, MeterSettings
from hitmeter.sources.change_log import DatedChangeLog
from hitmeter.sources.tables import REQUEST_LOG, REQUEST_MESSAGES, SITE_SETTINGS

MESSAGE_COLUMNS = ("topic_partition", "message_offset", "tracking_key", "arrival_ms")


def assign_batches(
    spark: SparkSession, data_dir: str, settings: MeterSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Assign every message, valid or not, to a batch by arrival time."""
    batched = admission.assign_batches(REQUEST_MESSAGES.read(spark, data_dir), settings)
    return batched.select(*MESSAGE_COLUMNS, "batch_ms")


def drop_stale(
    spark: SparkSession, data_dir: str, settings: MeterSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Drop invalid and stale messages, and return the rest with their batch and hits."""
    accepted = admission.get_accepted_requests(
        REQUEST_MESSAGES.read(spark, data_dir), settings
    )
    return accepted.select(*MESSAGE_COLUMNS, "batch_ms", "hits")


def project_hits(
    spark: SparkSession, data_dir: str, settings: MeterSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Project accepted messages to the columns needed for windowing: key, arrival, batch and hits."""
    return admission.project_hits(drop_stale(spark, data_dir, settings))


def sliding_sum(
    spark: SparkSession, data_dir: str, settings: MeterSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Sum each key's hits over the trailing window at every tick, without trailing zeros."""
    return windows.compute_sliding_sum(
        project_hits(spark, data_dir, settings), settings
    )


def active_keys(
    spark: SparkSession, data_dir: str, settings: MeterSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return a zero marker at every tick for each key seen in the last two windows."""
    return windows.build_zero_markers(project_hits(spark, data_dir, settings), settings)


def union_zero_markers(
    spark: SparkSession, data_dir: str, settings: MeterSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Union the accepted hits with the zero markers that later clear their counters."""
    return windows.union_zero_markers(project_hits(spark, data_dir, settings), settings)


def usage_counts(
    spark: SparkSession, data_dir: str, settings: MeterSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the window count per key and tick, with trailing zeros after a key becomes inactive."""
    return windows.usage_counts(project_hits(spark, data_dir, settings), settings)


def site_keys(
    spark: SparkSession, data_dir: str, settings: MeterSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add the site-specific document ID to each count."""
    return counters.site_keys(usage_counts(spark, data_dir, settings), settings.site)


def counter_documents(
    spark: SparkSession, data_dir: str, settings: MeterSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Serialize each count as a JSON document with its TTL."""
    documents = counters.counter_documents(
        site_keys(spark, data_dir, settings), settings
    )
    return documents.select("doc_id", "tick_ms", "body", "ttl_s")


def upsert_counters(
    spark: SparkSession, data_dir: str, settings: MeterSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one upsert record for each nonzero count."""
    changes = counters.change_log(sliding_sum(spark, data_dir, settings), settings)
    return changes.filter(F.col("op") == UPSERT)


def delete_counters(
    spark: SparkSession, data_dir: str, settings: MeterSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one delete record for each zero count."""
    changes = counters.change_log(usage_counts(spark, data_dir, settings), settings)
    return changes.filter(F.col("op") == DELETE).select("doc_id", "tick_ms", "op")


def changed_counters_only(
    spark: SparkSession, data_dir: str, settings: MeterSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return writes only for counters that changed or would otherwise expire, to reduce store traffic."""
    return counters.necessary_writes(project_hits(spark, data_dir, settings), settings)


def meter_sites_from_settings(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: MeterSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Run the producer and meter for every site, each with its own window and slide.

    `settings` supplies defaults for unset values. `<output>/sites` lists rejected and unconfigured
    sites with the reason; `<output>/changes` has one partition for each site that ran.
    """
    output = output or new_output_path(spark, "sites")
    request_log = REQUEST_LOG.read(spark, data_dir)
    validated_settings = sites.validate_settings(
        SITE_SETTINGS.read(spark, data_dir), settings
    )
    sites.build_site_report(request_log, validated_settings).write.parquet(
        f"{output}/sites"
    )
    changes = sites.meter_sites(request_log, validated_settings)
    return write_and_read(changes, f"{output}/changes", "site_label").drop(
        "site_label", "body"
    )


def backfill_counter_log(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    rebuild: dt.date | None = dt.date(2025, 3, 4),
    settings: MeterSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Backfill the change log from the request log by event time, and rebuild one date partition.

    All dates are built if `<output>/changes` does not exist yet; otherwise only `rebuild` is.
    """
    request_log = REQUEST_LOG.read(spark, data_dir)
    output = output or new_output_path(spark, "backfill")
    change_log = DatedChangeLog(spark, f"{output}/changes", settings)
    if not change_log.exists():
        filter_incomplete_requests(request_log).write.parquet(
            f"{output}/quarantine", mode="ignore"
        )
        change_log.build(request_log)
    if rebuild:
        change_log.rebuild(request_log, rebuild)
    return change_log.read().select(
        "doc_id", "tick_ms", "tick_date", "op", "hit_count", "body"
    )
