"""Tests that compact state and contiguous slices yield the same store writes as per-tick replay."""

from collections import Counter
from dataclasses import replace

import pytest
from hitmeter.files import Journal
from hitmeter.sources.tables import REQUEST_MESSAGES
from hitmeter.streaming import replay
from tests.test_streaming_meter import generate_messages

COLUMNS = ("doc_id", "tick_ms", "hit_count")


def get_latest_counts(counts, as_of_ms):
    latest_by_key = {
        key: (tick_ms, hits)
        for key, tick_ms, hits in sorted(counts)
        if tick_ms <= as_of_ms
    }
    return Counter((f"{key}:hq", *count) for key, count in latest_by_key.items())


def test_replay_checksum_is_sum_of_row_hashes(spark, stream):
    messages_df = spark.createDataFrame(generate_messages(), REQUEST_MESSAGES.schema)
    replay.Replay(spark, stream).queue(messages_df)
    checksum = (
        sum(row[0] for row in messages_df.selectExpr("xxhash64(*)").collect()) % 2**64
    )
    (step,) = Journal(
        spark, f"{stream.checkpoint}/replay/request_messages/journal"
    ).last()["steps"]
    assert step["input"] == f"60 rows with checksum {checksum:016x}"
