"""Validate and deduplicate the archived request log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitmeter.functions.ticks import next_tick
from hitmeter.settings import DEFAULT_SETTINGS, Windowing

# Counters and limits apply per (request group, client) pair.
PAIR_COLUMNS = ("request_group", "client")
REQUIRED_COLUMNS = (*PAIR_COLUMNS, "event_ms", "hits")


def filter_complete_requests(log: DataFrame) -> DataFrame:
    """Return rows with no nulls in the required columns, keeping duplicates and empty strings."""
    for name in REQUIRED_COLUMNS:
        log = log.filter(F.col(name).isNotNull())
    return log


def filter_incomplete_requests(log: DataFrame) -> DataFrame:
    """Return rows with a null in any required column, listing those columns in `missing`."""
    missing = F.array_compact(
        F.array(*(F.when(F.isnull(name), name) for name in REQUIRED_COLUMNS))
    )
    any_missing = " OR ".join(f"{name} IS NULL" for name in REQUIRED_COLUMNS)
    return log.filter(any_missing).withColumn("missing", missing)


def deduplicate_requests(log: DataFrame, *columns: str) -> DataFrame:
    """Return one row per request, with `request_id` and `columns`.

    Rows with the same ID are duplicates, so only the columns a job needs have to be shuffled.
    """
    return log.select("request_id", *columns).distinct()


def get_valid_requests(log: DataFrame, *extra_cols: str) -> DataFrame:
    """Return complete, deduplicated requests with their ID, required columns and `extra_cols`."""
    return deduplicate_requests(
        filter_complete_requests(log), *REQUIRED_COLUMNS, *extra_cols
    )


def batch_by_event_time(
    requests: DataFrame, settings: Windowing = DEFAULT_SETTINGS
) -> DataFrame:
    """Add `batch_ms` based on event time, as if each request had arrived without delay."""
    return requests.withColumn("batch_ms", next_tick("event_ms", settings.slide_ms))
