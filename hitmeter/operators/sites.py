"""Meter all sites in one pass, using per-site window and slide settings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitmeter.functions.wire import site_label
from hitmeter.operators.admission import get_accepted_requests
from hitmeter.operators.counters import CHANGE_COLUMNS, counter_changes, site_keys
from hitmeter.operators.messages import encode_requests
from hitmeter.operators.request_log import filter_complete_requests
from hitmeter.operators.windows import usage_counts
from hitmeter.settings import DEFAULT_SETTINGS, MIN_WINDOW_MS, MeterSettings, Windowing


def validate_settings(
    site_settings: DataFrame, defaults: MeterSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fill in defaults and add each site's validation error as `refusal` (null if valid)."""
    with_defaults = site_settings.fillna(
        {
            "window_ms": defaults.window_ms,
            "slide_ms": defaults.slide_ms,
            "batch_interval_ms": defaults.slide_ms,
        }
    )
    window = F.col("window_ms")
    slide = F.col("slide_ms")
    validation_error = (
        F.when(slide <= 0, "the slide is not positive")
        .when(
            slide != F.col("batch_interval_ms"),
            "the slide differs from the batch interval",
        )
        .when(window < MIN_WINDOW_MS, "the window is shorter than a second")
        .when(window % slide != 0, "the window is not a multiple of the slide")
    )
    return with_defaults.withColumn("refusal", validation_error)


def build_site_report(log: DataFrame, validated_settings: DataFrame) -> DataFrame:
    """Report the status of every site that has settings or traffic.

    The status is `running`, `refused` or `unconfigured`; the last two include a `reason`.
    """
    traffic = log.groupBy("site").agg(F.count("*").alias("logged_rows"))
    is_unconfigured = F.col("slide_ms").isNull()
    status = (
        F.when(is_unconfigured, "unconfigured")
        .when(F.col("refusal").isNotNull(), "refused")
        .otherwise("running")
    )
    reason = F.when(is_unconfigured, "the site has no settings").otherwise(
        F.col("refusal")
    )
    return validated_settings.join(traffic, "site", "full").select(
        "site",
        status.alias("status"),
        reason.alias("reason"),
        "window_ms",
        "slide_ms",
        "batch_interval_ms",
        F.zeroifnull("logged_rows").alias("logged_rows"),
    )


def meter_sites(log: DataFrame, validated_settings: DataFrame) -> DataFrame:
    """Encode and meter valid sites' logged requests, returning counter changes by `site_label`."""
    valid_sites = validated_settings.filter(F.col("refusal").isNull()).withColumn(
        "site_label", site_label("site")
    )
    site_windowing = Windowing(F.col("window_ms"), F.col("slide_ms"))
    messages = (
        encode_requests(filter_complete_requests(log))
        .select("site", "tracking_key", "payload", "arrival_ms")
        .join(valid_sites, "site")
    )
    requests = site_keys(get_accepted_requests(messages, site_windowing), F.col("site"))
    counts = usage_counts(
        requests, site_windowing, ["doc_id", "site_label", "window_ms", "slide_ms"]
    )
    return counter_changes(counts, site_windowing).select("site_label", *CHANGE_COLUMNS)
