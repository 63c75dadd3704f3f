"""Test that the streaming meter matches the reference implementation for any batching or restart."""

import json
import random
import time
import uuid
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from hitmeter import MeterSettings
from hitmeter.plans import streams
from hitmeter.sources.tables import REQUEST_MESSAGES
from hitmeter.sources.topics import build_reader_options
from hitmeter.streaming import running
from hitmeter.streaming.replay import Replay, play
from hitmeter.streaming.running import (
    run_with_restarts,
)
from tests.support import to_multiset, make_message, write_tables
from tests.timeline import brute_force_counts


def generate_messages(seed=1):
    rng = random.Random(seed)
    return [
        make_message(
            rng.choice("aab"),
            arrival_ms,
            rng.randint(-2, 5),
            arrival_ms - rng.choice([0, 0, 9_000, 20_000]),
        )
        for arrival_ms in sorted(500 * rng.randint(1, 240) for _ in range(60))
    ]


def filter_counts_by_tick_range(counts, after_ms, through_ms=10**9):
    return Counter(row for row in counts if after_ms < row[1] <= through_ms)


class FailingStore:
    """Store wrapper whose first `failures` writes apply only the upserts and then raise."""

    def __init__(self, store, failures):
        self.store = store
        self.failures = failures
        self.attempts = 0

    def apply(self, changes_df):
        self.attempts += 1
        if self.attempts > self.failures:
            self.store.apply(changes_df)
        else:
            self.store.apply(changes_df.filter("op = 'upsert'"))
            raise ConnectionError("the store went away")


def test_merge_sources_reads_one_stream_per_receiver(spark, tmp_path):
    rows = [make_message("k", 100, receiver=7 * i) for i in range(35)]
    data_dir = write_tables(tmp_path / "data", {REQUEST_MESSAGES: rows})
    assert to_multiset(streams.merge_sources(spark, data_dir, str(tmp_path))) == {
        ("k", 2_000, 35, 35, 35): 1
    }
    assert len(list((tmp_path / "checkpoint/output/sources").iterdir())) == 35


def test_old_failures_do_not_count_toward_restart_limit(monkeypatch):
    failure_times_s = [0, 10, 20, 61, 71, 81]
    now_s = [0]
    monkeypatch.setattr(running, "monotonic", lambda: now_s[0])

    def run_flaky_job():
        if failure_times_s:
            now_s[0] = failure_times_s.pop(0)
            raise StreamingQueryException("failed")

    assert run_with_restarts(run_flaky_job) == 6


@pytest.mark.parametrize(
    ("arrivals", "sizes"),
    [([1, *range(10**12, 10**12 + 399)], [100] * 4), ([10**12] * 400, [400])],
    ids=["one wild time", "one instant"],
)
def test_replay_slices_are_as_balanced_as_timestamps_allow(
    spark, stream, arrivals, sizes
):
    messages_df = spark.createDataFrame(
        [make_message("k", ts) for ts in arrivals], REQUEST_MESSAGES.schema
    )
    replay, batch_sizes = Replay(spark, stream), []
    replay.queue(messages_df, slices=4)

    def record_batch_size(batch_df, _batch_id):
        batch_sizes.append(batch_df.count())

    play(
        lambda: [
            running.start_foreach_nonempty_batch(
                replay.stream(), record_batch_size, stream, "sizes"
            )
        ],
        replay,
    )
    assert batch_sizes == pytest.approx(sizes, rel=0.25)


def test_replay_counts_arrivals_before_epoch(spark, tmp_path):
    rows = [make_message("k", -100_000, 2), make_message("k", 5_000)]
    settings = MeterSettings(7_000, 700)
    data_dir = write_tables(tmp_path, {REQUEST_MESSAGES: rows})
    counts_df = streams.stream_usage(spark, data_dir, settings=settings)
    assert to_multiset(counts_df) == brute_force_counts(rows, settings)


@pytest.mark.parametrize(
    "job",
    [
        streams.meter_requests_stream,
        streams.write_counters,
        streams.resume_with_new_window,
    ],
    ids=lambda job: job.__name__,
)
def test_rerunning_completed_replay_is_idempotent(spark, small_dir, tmp_path, job):
    first_result = to_multiset(job(spark, small_dir, str(tmp_path)))
    assert to_multiset(job(spark, small_dir, str(tmp_path))) == first_result


def test_checkpoint_resume_rejects_different_input(
    spark, empty_dir, small_dir, tmp_path
):
    streams.stream_usage(spark, empty_dir, str(tmp_path))
    with pytest.raises(ValueError, match="is a replay of 0 rows"):
        streams.stream_usage(spark, small_dir, str(tmp_path))


def test_checkpoint_resume_rejects_checksum_mismatch(spark, tmp_path):
    def run_replay(hits):
        data_dir = write_tables(
            tmp_path / str(hits), {REQUEST_MESSAGES: [make_message("k", 100, hits)]}
        )
        return streams.stream_usage(spark, data_dir, f"{tmp_path}/out")

    run_replay(5)
    with pytest.raises(ValueError, match="is a replay of 1 rows with checksum"):
        run_replay(9)


def test_job_restores_session_config_and_stops_queries(spark, empty_dir):
    original_conf = dict(spark.conf.getAll)
    streams.stream_usage(spark, empty_dir)
    assert dict(spark.conf.getAll) == original_conf
    assert not spark.streams.active
