"""Input tables and their declared schemas.

Each table is stored in the data folder as `<name>.parquet`, either a file or a folder of files.
Columns ending in `_ms` are in milliseconds (epoch milliseconds for timestamps).
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Table:
    """An input table, defined by its name in the data folder and its DDL schema."""

    name: str
    schema: str

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the full table."""
        return spark.read.schema(self.schema).parquet(f"{data_dir}/{self.name}.parquet")

    def read_stream(
        self, spark: SparkSession, data_dir: str, **options: str
    ) -> DataFrame:
        """Read the table's files as a stream. Row order is not guaranteed."""
        # A streaming source path must be a folder or a glob; only a glob also matches one file.
        escaped_dir = re.sub(r"([\\*?\[\]{}])", r"\\\1", str(data_dir))
        reader = spark.readStream.schema(self.schema).options(**options)
        return reader.parquet(f"{escaped_dir}/{{{self.name}.parquet}}")


# Usage messages consumed from the request topic by one site's receivers.
REQUEST_MESSAGES = Table(
    "request_messages",
    "message_offset BIGINT, topic_partition INT, receiver INT, tracking_key STRING, "
    "payload STRING, arrival_ms BIGINT",
)

# Raw broker records from any topic.
BROKER_RECORDS = Table(
    "broker_records",
    "record_offset BIGINT, topic STRING, topic_partition INT, key_bytes BINARY, "
    "value_bytes BINARY, broker_time TIMESTAMP",
)

# Archived web service log for all sites. Rows with the same request_id are duplicates.
REQUEST_LOG = Table(
    "request_log",
    "request_id BIGINT, site STRING, request_group STRING, client STRING, event_ms BIGINT, "
    "hits BIGINT, arrival_ms BIGINT, source_addr STRING",
)

# A later period of the same log, which may include traffic from leaked API keys.
RECENT_REQUESTS = Table("recent_requests", REQUEST_LOG.schema)

# Counter store change feed for all sites. Rows with the same write_id are duplicates.
COUNTER_WRITES = Table(
    "counter_writes",
    "write_id BIGINT, doc_id STRING, tick_ms BIGINT, op STRING, body STRING, ttl_s INT, "
    "received_ms BIGINT",
)

# Counter store snapshot, one row per document.
COUNTER_STORE = Table(
    "counter_store", "doc_id STRING, body STRING, written_ms BIGINT, ttl_s INT"
)

# Rate limiter calls. Rows with the same check_id are duplicates.
LIMIT_CHECKS = Table(
    "limit_checks",
    "check_id BIGINT, client STRING, check_ms BIGINT, "
    "asks ARRAY<STRUCT<request_group: STRING, hits: BIGINT>>",
)

# Client registry, one row per client.
API_ACCOUNTS = Table("api_accounts", "client STRING, tier STRING, parent_client STRING")

# Manual reviews of whether a client is abusive.
ABUSE_REVIEWS = Table(
    "abuse_reviews",
    "review_id BIGINT, client STRING, reviewed_at TIMESTAMP, abusive BOOLEAN",
)

# Manual reviews of whether an API key was compromised on a UTC day. Higher ids are more recent.
LEAK_REVIEWS = Table(
    "leak_reviews", "review_id BIGINT, client STRING, day_ms BIGINT, leaked BOOLEAN"
)

# Hits allowed per window and per UTC day, by request group and tier. Null means unlimited.
RATE_LIMITS = Table(
    "rate_limits",
    "limit_id BIGINT, request_group STRING, tier STRING, window_hits BIGINT, daily_hits BIGINT",
)

# Each site's meter settings. Null means the default.
SITE_SETTINGS = Table(
    "site_settings",
    "site STRING, window_ms BIGINT, slide_ms BIGINT, batch_interval_ms BIGINT",
)
