"""Backfill the change log from the archived request log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitmeter.functions.ticks import DAY_MS, midnight_ms, utc_date
from hitmeter.operators.counters import CHANGE_COLUMNS, counter_changes, site_keys
from hitmeter.operators.messages import encode_requests
from hitmeter.operators.request_log import batch_by_event_time, get_valid_requests
from hitmeter.operators.windows import usage_counts
from hitmeter.settings import DEFAULT_SETTINGS, MeterSettings


def rebuild_changes(
    request_log: DataFrame,
    settings: MeterSettings = DEFAULT_SETTINGS,
    date: dt.date | None = None,
) -> DataFrame:
    """Rebuild all sites' changes by event time, with `tick_date`, optionally for a single `date`.

    Requests are deduplicated, and none is dropped as stale. A single-date backfill also reads
    requests from just before midnight whose windows and trailing zero counts extend into that date.
    """
    if date is not None:
        day_start_ms = midnight_ms(date)
        request_log = request_log.filter(
            F.col("event_ms").between(
                day_start_ms - settings.due_ms, day_start_ms + DAY_MS
            )
        )
    requests = encode_requests(
        batch_by_event_time(get_valid_requests(request_log, "site"), settings)
    )
    counts = usage_counts(site_keys(requests, F.col("site")), settings, ["doc_id"])
    changes = counter_changes(counts, settings).select(
        *CHANGE_COLUMNS, utc_date("tick_ms").alias("tick_date")
    )
    return changes if date is None else changes.filter(F.col("tick_date") == date)
