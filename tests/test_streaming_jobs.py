"""Tests for the other streaming jobs, with input split manually across micro-batches and restarts."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from hitmeter import StreamSettings
from hitmeter.files import Segments
from hitmeter.plans.streams import stream_event_time_usage
from hitmeter.sources.tables import (
    API_ACCOUNTS,
    COUNTER_WRITES,
    LIMIT_CHECKS,
    RATE_LIMITS,
    REQUEST_MESSAGES,
)
from hitmeter.sources.versioned import VersionedTable
from hitmeter.streaming import deduplication, limiting, monitoring, views
from hitmeter.streaming.lateness import read_late_calls, read_late_messages
from hitmeter.streaming.running import read_output, stopping
from tests.support import (
    FileStreamSource,
    to_multiset,
    make_heartbeat,
    make_message,
    write_tables,
)


@pytest.fixture(params=["before", "after"])
def run_with_crash(request, monkeypatch, inbox):
    """Send a job two files, crash it just before or after it commits the second, then restart it."""

    def run(start_job, table_cls, method_name, first_batch, second_batch):
        commit = getattr(table_cls, method_name)

        def failing_commit(*args, **kwargs):
            if request.param == "after":
                commit(*args, **kwargs)
            raise OSError("crashed")

        with stopping(start_job()) as queries, monkeypatch.context() as patch:
            inbox.send(first_batch, *queries)
            patch.setattr(table_cls, method_name, failing_commit)
            with pytest.raises(StreamingQueryException, match="crashed"):
                inbox.send(second_batch, *queries)
        with stopping(start_job()) as queries:
            inbox.send([make_heartbeat(10**7)], *queries)

    return run


def test_duplicates_are_counted_once_at_earliest_arrival(
    spark, tmp_path, inbox, run_with_crash
):
    def make_duplicate(arrival_ms, offset=0):
        return make_message(
            "k", arrival_ms, 5, event_ms=10**6, offset=offset, receiver=arrival_ms
        )

    stream = StreamSettings(f"{tmp_path}/checkpoint", lateness_ms=3_000)
    run_with_crash(
        lambda: deduplication.start_deduplicated_usage(
            inbox.stream, f"{tmp_path}/out", stream
        ),
        Segments,
        "add",
        first_batch=[make_duplicate(4_000), make_duplicate(2_500)],
        second_batch=[
            make_duplicate(1_000),
            make_duplicate(500_000),
            make_duplicate(600_000, offset=1),
        ],
    )
    counts = to_multiset(
        read_output(spark, f"{tmp_path}/out", deduplication.COUNTS_SCHEMA)
    )
    ticks = [*range(2_000, 12_000, 2_000), *range(602_000, 612_000, 2_000)]
    assert counts == {("k", tick_ms, 5): 1 for tick_ms in ticks}


def corrupt_parquet_files(directory):
    """Corrupt every Parquet file under a directory so that a job fails if it reads one."""
    files = list(directory.rglob("*.parquet"))
    assert files
    for path in files:
        path.write_bytes(b"made-up damage")


def count_new_rows(directory, existing_files):
    return sum(
        pq.read_metadata(path).num_rows
        for path in set(directory.rglob("*.parquet")) - existing_files
    )


def test_deduplication_skips_and_evicts_stale_state(spark, tmp_path, inbox, stream):
    state_dir = tmp_path / "checkpoint/first_copies"
    start_job = deduplication.start_deduplicated_usage
    future = make_message("future", 1, event_ms=10**6)
    with stopping(start_job(inbox.stream, f"{tmp_path}/out", stream)) as queries:
        inbox.send(
            [future, *(make_message("old", 1, offset=n) for n in range(5_000))],
            *queries,
        )
        for now_ms in (20_000, 60_000):
            inbox.send([make_heartbeat(now_ms)], *queries)
        corrupt_parquet_files(state_dir / "recent")
        inbox.send(
            [
                make_message("new", 60_000),
                (*future[:-1], 60_000),
                make_heartbeat(62_000),
            ],
            *queries,
        )
    assert count_new_rows(state_dir, set()) == 2
    counts_df = read_output(spark, f"{tmp_path}/out", deduplication.COUNTS_SCHEMA)
    assert to_multiset(counts_df.filter("tick_ms > 10000")) == {("new", 62_000, 1): 1}


def test_deduplication_stores_only_state_needed_by_later_batches(
    spark, tmp_path, inbox, stream
):
    expired = [make_message("settled", 1, offset=n) for n in range(1_000)]
    in_window = make_message("counted", 53_000, event_ms=45_000, offset=1_000)
    not_yet_stale = make_message("young", 45_000, event_ms=52_001, offset=1_001)
    start_job = deduplication.start_deduplicated_usage
    with stopping(start_job(inbox.stream, f"{tmp_path}/out", stream)) as queries:
        inbox.send(
            [*expired, in_window, not_yet_stale, make_heartbeat(60_000)], *queries
        )
        assert count_new_rows(tmp_path / "checkpoint/first_copies", set()) == 2
        inbox.send([(*not_yet_stale[:-1], 60_000), make_heartbeat(80_000)], *queries)
    first_arrivals = [
        ("settled", 2_000, 1_000),
        ("counted", 54_000, 1),
        ("young", 46_000, 1),
    ]
    assert to_multiset(
        read_output(spark, f"{tmp_path}/out", deduplication.COUNTS_SCHEMA)
    ) == {
        (key, batch_ms + 2_000 * n, hits): 1
        for key, batch_ms, hits in first_arrivals
        for n in range(5)
    }


def test_deduplication_writes_one_file_per_state_partition(tmp_path, inbox, stream):
    rows = [make_message(f"k{n}", 1, offset=n) for n in range(100)]
    start_job = deduplication.start_deduplicated_usage
    with stopping(start_job(inbox.stream, f"{tmp_path}/out", stream)) as queries:
        inbox.send([*rows, make_heartbeat(20_000)], *queries)
    assert len(list(tmp_path.glob("out/*/*.parquet"))) == stream.state_partitions


def test_deduplication_handles_null_empty_and_duplicate_rows(
    spark, tmp_path, inbox, stream
):
    def make_batch(arrival_ms):
        return 2 * [
            make_message("", arrival_ms, event_ms=1),
            make_message(None, arrival_ms, event_ms=1),
            make_message("no partition", arrival_ms, event_ms=1, partition=None),
            make_message("no offset", arrival_ms, event_ms=1, offset=None),
            (0, 0, 0, "no payload", None, arrival_ms),
        ]

    start_job = deduplication.start_deduplicated_usage
    with stopping(start_job(inbox.stream, f"{tmp_path}/out", stream)) as queries:
        inbox.send([*make_batch(1), make_heartbeat(2_000)], *queries)
        inbox.send([*make_batch(2_000), make_heartbeat(4_000)], *queries)
        inbox.send([make_heartbeat(6_000)], *queries)
    # A message with a null partition or offset is not deduplicated across micro-batches.
    expected = {"": (1, 1, 1), "no partition": (1, 2, 2), "no offset": (1, 2, 2)}
    assert to_multiset(
        read_output(spark, f"{tmp_path}/out", deduplication.COUNTS_SCHEMA)
    ) == {
        (key, 2_000 * n, hits): 1
        for key in expected
        for n, hits in enumerate(expected[key], 1)
    }


def test_batch_does_not_read_refilled_buckets(tmp_path, inbox, stream):
    buckets_dir = tmp_path / "buckets"
    with stopping(
        limiting.start_token_bucket(inbox.stream, str(buckets_dir), stream)
    ) as queries:
        inbox.send(
            [*(make_message(str(n), 1, 100) for n in range(5_000)), make_heartbeat(2)],
            *queries,
        )
        corrupt_parquet_files(buckets_dir)
        existing_files = set(buckets_dir.rglob("*.parquet"))
        inbox.send([make_message("7", 10_002, 100), make_heartbeat(10_003)], *queries)
    assert count_new_rows(buckets_dir, existing_files) == 1


def test_batch_does_not_read_expired_documents(spark, tmp_path, stream):
    source = FileStreamSource(spark, tmp_path / "feed", COUNTER_WRITES)
    view_dir = tmp_path / "view"
    expired_writes = [
        (n, f"{n}:a", 2_000, "upsert", '{"count":3}', 10, 0) for n in range(5_000)
    ]
    with stopping(
        views.CrossSiteView(spark, str(view_dir)).start(source.stream, stream)
    ) as queries:
        source.send(
            [*expired_writes, (-1, "7:b", 60_000, "delete", None, None, 0)], *queries
        )
        assert count_new_rows(view_dir / "alive", set()) == 0
        corrupt_parquet_files(view_dir / "totals")
        existing_files = set(view_dir.rglob("*.parquet"))
        source.send([(-2, "7:c", 62_000, "upsert", '{"count":4}', 10, 0)], *queries)
    assert count_new_rows(view_dir, existing_files) == 2
    latest_part = max((view_dir / "totals/parts").iterdir())
    assert to_multiset(spark.read.parquet(str(latest_part)).drop("_version")) == {
        ("7", 3, 1, 4, 62_000): 1
    }


def test_deduplication_counts_out_of_order_messages_unless_late(
    spark, tmp_path, inbox, stream
):
    on_time = make_message("on time", 4_000, offset=1)
    late = make_message("late", 3_999, offset=2)
    start_job = deduplication.start_deduplicated_usage
    with stopping(start_job(inbox.stream, f"{tmp_path}/out", stream)) as queries:
        for rows in (
            [make_heartbeat(4_001)],
            [on_time, late],
            [make_heartbeat(60_000)],
        ):
            inbox.send(rows, *queries)
    counts_df = read_output(spark, f"{tmp_path}/out", deduplication.COUNTS_SCHEMA)
    assert to_multiset(counts_df, "tracking_key") == {("on time",): 5}
    assert to_multiset(read_late_messages(spark, stream)) == {late: 1}


def test_token_bucket_processes_out_of_order_messages_unless_late(
    spark, tmp_path, inbox, stream
):
    on_time = make_message("k", 4_000, 7, offset=1)
    late = make_message("k", 3_999, 9, offset=2)
    path = f"{tmp_path}/buckets"
    with stopping(limiting.start_token_bucket(inbox.stream, path, stream)) as queries:
        for rows in ([make_heartbeat(4_000)], [on_time, late, make_heartbeat(5_000)]):
            inbox.send(rows, *queries)
    assert to_multiset(
        limiting.read_buckets(spark, path), "allowed_hits", "denied_hits"
    ) == {(7, 0): 1}
    assert to_multiset(read_late_messages(spark, stream)) == {late: 1}


def test_batch_health_counts_on_time_messages_and_quarantines_late_ones(
    spark, tmp_path, inbox, stream
):
    on_time = make_message("k", 4_000, 7, offset=1)
    late = make_message("k", 3_999, 9, offset=2)
    metrics = monitoring.get_health_table(spark, f"{tmp_path}/health")
    with stopping(
        monitoring.start_batch_health(inbox.stream, metrics, stream)
    ) as queries:
        for rows in ([make_heartbeat(4_001)], [on_time, late, make_heartbeat(6_000)]):
            inbox.send(rows, *queries)
    assert to_multiset(metrics.read(), "batch_ms", "received", "hits") == {
        (6_000, 1, 7): 1
    }
    assert to_multiset(read_late_messages(spark, stream)) == {late: 1}


def test_alerts_quarantine_message_whose_first_tick_was_already_evaluated(
    spark, tmp_path, inbox, stream
):
    accounts_df = spark.createDataFrame([("c", "free", None)], API_ACCOUNTS.schema)
    limits_df = spark.createDataFrame([(1, "g", "free", 5, None)], RATE_LIMITS.schema)
    on_time = make_message("g:c", 4_000, 7, offset=1)
    late = make_message("g:other", 3_999, 9, offset=2)
    path = f"{tmp_path}/out"
    queries = monitoring.start_limit_alerts(
        inbox.stream, accounts_df, limits_df, path, stream
    )
    with stopping(queries):
        for rows in ([make_heartbeat(4_001)], [on_time, late, make_heartbeat(6_000)]):
            inbox.send(rows, *queries)
    alerts_df = read_output(spark, path, monitoring.ALERT_SCHEMA)
    assert to_multiset(alerts_df) == {("g:c", 6_000, "raised", 7, 5): 1}
    assert to_multiset(read_late_messages(spark, stream)) == {late: 1}


def test_retried_batch_does_not_consume_tokens_twice(
    spark, tmp_path, inbox, stream, run_with_crash
):
    run_with_crash(
        lambda: limiting.start_token_bucket(
            inbox.stream, f"{tmp_path}/buckets", stream
        ),
        Segments,
        "add",
        first_batch=[make_message("k", 0, 60), make_message("k", 1_000, 50, offset=2)],
        second_batch=[
            make_message("k", 1_000, 1, offset=1),
            make_message("k", 1_100, 50),
        ],
    )
    buckets_df = limiting.read_buckets(spark, f"{tmp_path}/buckets")
    assert to_multiset(buckets_df, "allowed_hits", "denied_hits", "level") == {
        (111, 50, 0): 1
    }


def test_running_hit_total_is_correct_after_crash(
    spark, tmp_path, inbox, stream, run_with_crash
):
    metrics = monitoring.get_health_table(spark, f"{tmp_path}/health")
    run_with_crash(
        lambda: monitoring.start_batch_health(inbox.stream, metrics, stream),
        VersionedTable,
        "upsert",
        first_batch=[
            make_message("k", 1, 3),
            make_message(None, 2),
            make_message("k", 20_000, 9, event_ms=0),
        ],
        second_batch=[make_message("k", 21_999, 4), make_message("k", 30_000, -1)],
    )
    assert sorted(to_multiset(metrics.read()).elements()) == [
        (2_000, 2, 1, 0, 1, 3, 3),
        (22_000, 2, 0, 1, 1, 4, 7),
        (32_000, 1, 0, 0, 1, -1, 6),
    ]


def test_alert_clears_without_further_messages(spark, tmp_path, inbox, stream):
    accounts_df = spark.createDataFrame([("a b", "free", None)], API_ACCOUNTS.schema)
    limits_df = spark.createDataFrame([(1, "g", "free", 5, None)], RATE_LIMITS.schema)
    path = f"{tmp_path}/out"
    queries = monitoring.start_limit_alerts(
        inbox.stream, accounts_df, limits_df, path, stream
    )
    with stopping(queries):
        inbox.send(
            [make_message("g:a+b", 1, 5), make_message("g:a%20b", 1, 99)], *queries
        )
        inbox.send([make_message("g:a+b", 2_000, 1)], *queries)
        inbox.send([make_heartbeat(12_000)], *queries)
    assert to_multiset(read_output(spark, path, monitoring.ALERT_SCHEMA)) == {
        ("g:a+b", 4_000, "raised", 6, 5): 1,
        ("g:a+b", 12_000, "cleared", 1, 5): 1,
    }


def test_session_includes_message_exactly_one_window_later(
    spark, tmp_path, inbox, stream
):
    path = f"{tmp_path}/out"
    with stopping(
        monitoring.start_usage_sessions(inbox.stream, path, stream)
    ) as queries:
        inbox.send([make_message("k", 1_000), make_heartbeat(11_000)], *queries)
        inbox.send(
            [
                make_message("k", 11_000),
                make_message("k", 21_001),
                make_heartbeat(31_002),
            ],
            *queries,
        )
    assert to_multiset(read_output(spark, path, monitoring.SESSION_SCHEMA)) == {
        ("k", 1_000, 11_000, 2, 2): 1,
        ("k", 21_001, 21_001, 1, 1): 1,
    }


def test_sessions_include_out_of_order_messages_unless_late(
    spark, tmp_path, inbox, stream
):
    on_time = make_message("on time", 10_000, offset=1)
    late = make_message("late", 9_999, offset=2)
    path = f"{tmp_path}/out"
    with stopping(
        monitoring.start_usage_sessions(inbox.stream, path, stream)
    ) as queries:
        for rows in ([make_heartbeat(20_000)], [on_time, late, make_heartbeat(20_001)]):
            inbox.send(rows, *queries)
    sessions_df = read_output(spark, path, monitoring.SESSION_SCHEMA)
    assert to_multiset(sessions_df) == {("on time", 10_000, 10_000, 1, 1): 1}
    assert to_multiset(read_late_messages(spark, stream)) == {late: 1}


def test_calls_and_messages_for_finalized_slot_are_quarantined(
    spark, tmp_path, inbox, stream
):
    call_source = FileStreamSource(spark, tmp_path / "calls", LIMIT_CHECKS)
    path = f"{tmp_path}/out"
    on_time = make_message("other", 30_000, offset=1)
    late = make_message("other", 29_999, offset=2)
    call_rows = [(check_ms, "c", check_ms, [("g", 1)]) for check_ms in (19_999, 20_000)]
    call_source.send([(None, None, 30_000, None)])
    inbox.send([make_heartbeat(30_000)])
    queries = monitoring.start_unreported_calls(
        call_source.stream, inbox.stream, path, stream
    )
    with stopping(queries):
        queries[0].processAllAvailable()
        inbox.send([on_time, late, make_heartbeat(10**6)], *queries)
        call_source.send([*call_rows, (None, None, 10**6, None)], *queries)
    assert to_multiset(
        read_output(spark, path, monitoring.UNREPORTED_SCHEMA), "check_id"
    ) == {(20_000,): 1}
    assert to_multiset(read_late_calls(spark, stream), "check_id") == {(19_999,): 1}
    assert to_multiset(read_late_messages(spark, stream)) == {late: 1}


@pytest.mark.parametrize("calls_first", [True, False])
def test_unreported_calls_are_independent_of_stream_arrival_order(
    spark, tmp_path, inbox, stream, calls_first
):
    call_source = FileStreamSource(spark, tmp_path / "calls", LIMIT_CHECKS)
    check_times_ms = [14_999, 15_000, 25_000, 25_001, 25_001]
    batches = [
        (
            call_source,
            [(check_ms, "c", check_ms, [("g", None)]) for check_ms in check_times_ms],
        ),
        (
            call_source,
            [(25_001, "c", 25_001, [("g", None)]), (None, None, 10**6, None)],
        ),
        (inbox, [(0, 0, 0, "g:c", None, 25_000), make_heartbeat(10**6)]),
    ]
    start_job = monitoring.start_unreported_calls
    with stopping(
        start_job(call_source.stream, inbox.stream, f"{tmp_path}/out", stream)
    ) as queries:
        for source, rows in batches if calls_first else batches[2:] + batches[:2]:
            source.send(rows, *queries)
    unreported_df = read_output(spark, f"{tmp_path}/out", monitoring.UNREPORTED_SCHEMA)
    assert to_multiset(unreported_df, "check_ms") == {(14_999,): 1, (25_001,): 1}


def test_minute_usage_applies_late_updates_and_quarantines_out_of_range_events(
    spark, tmp_path, inbox, stream
):
    minute_usage = views.MinuteUsage(spark, str(tmp_path))
    with stopping(minute_usage.start(inbox.stream, stream)) as queries:
        early = make_message("early", 179_999, event_ms=189_999)
        far_future = make_message("wild", 70_000, event_ms=10**17)
        inbox.send([make_message("k", 60_000, 2), early, far_future], *queries)
        assert ("k", 60_000, 1, 2, 0) in to_multiset(minute_usage.read())
        late = [
            make_message("k", 179_999, 3, event_ms=119_999),
            make_message("k", 180_000, event_ms=119_999),
        ]
        inbox.send(late, *queries)
    assert to_multiset(minute_usage.read()) == {
        ("k", 60_000, 2, 5, 1): 1,
        ("early", 180_000, 1, 1, 0): 1,
    }
    assert to_multiset(
        spark.read.parquet(minute_usage.set_aside_path), "tracking_key", "reason"
    ) == {
        ("wild", "future_dated"): 1,
        ("k", "too_late"): 1,
    }


def test_message_for_finalized_minute_is_quarantined(spark, tmp_path, inbox, stream):
    on_time = make_message("on time", 60_000, offset=1)
    late = make_message("late", 59_999, offset=2)
    minute_usage = views.MinuteUsage(spark, str(tmp_path))
    with stopping(minute_usage.start(inbox.stream, stream)) as queries:
        for rows in ([make_message("k", 130_000)], [on_time, late]):
            inbox.send(rows, *queries)
    assert to_multiset(minute_usage.read(), "tracking_key") == {
        ("k",): 1,
        ("on time",): 1,
    }
    assert to_multiset(read_late_messages(spark, stream)) == {late: 1}


def test_replay_counts_minutes_before_epoch(spark, tmp_path):
    rows = [make_message("k", -100_000, 2), make_message("k", 1, 3)]
    data_dir = write_tables(tmp_path / "data", {REQUEST_MESSAGES: rows})
    assert to_multiset(
        stream_event_time_usage(spark, data_dir), "minute_ms", "hits"
    ) == {
        (-120_000, 2): 1,
        (0, 3): 1,
    }


def test_late_upsert_does_not_restore_deleted_counter(spark, tmp_path, stream):
    source = FileStreamSource(spark, tmp_path / "feed", COUNTER_WRITES)
    view = views.CrossSiteView(spark, f"{tmp_path}/view")
    with stopping(view.start(source.stream, stream)) as queries:
        source.send([(1, "k:a", 4_000, "upsert", '{"count":3}', 10, 0)], *queries)
        assert to_multiset(view.read()) == {("k", 1, 1, 3, 4_000): 1}
        source.send([(2, "k:b", 6_000, "delete", None, None, 0)], *queries)
        source.send([(3, "k:b", 4_000, "upsert", '{"count":9}', 10, 0)], *queries)
        assert to_multiset(view.read()) == {("k", 2, 1, 3, 6_000): 1}
        source.send([(4, "foreign", 14_000, "delete", None, None, 0)], *queries)
    assert to_multiset(view.read()) == {("k", 2, 0, 0, 6_000): 1}


def get_state_operator_metrics(query):
    return [
        state for progress in query.recentProgress for state in progress.stateOperators
    ]


def test_messages_with_adjacent_offsets_are_buffered_in_few_state_rows(
    spark, tmp_path, inbox, stream
):
    rows = [
        make_message("k", arrival_ms, event_ms=1, offset=n)
        for n in range(1_000)
        for arrival_ms in (1, 2)
    ]
    almost_stale = [make_message("k", 9_999, event_ms=1, offset=n) for n in (7, 1_000)]
    start_job = deduplication.start_deduplicated_usage
    with stopping(start_job(inbox.stream, f"{tmp_path}/out", stream)) as queries:
        for batch in (
            [*rows, make_heartbeat(9_999)],
            [*almost_stale, make_heartbeat(12_000)],
        ):
            inbox.send(batch, *queries)
        assert (
            0
            < sum(
                state.numRowsUpdated for state in get_state_operator_metrics(queries[0])
            )
            <= 10
        )
    counts_df = read_output(spark, f"{tmp_path}/out", deduplication.COUNTS_SCHEMA)
    expected = zip(range(2_000, 14_000, 2_000), [1_000] * 4 + [1_001, 1])
    assert to_multiset(counts_df, "tick_ms", "hit_count") == dict.fromkeys(expected, 1)


def test_batch_health_runs_stateful_operators_once_per_micro_batch(
    spark, tmp_path, inbox
):
    stream = StreamSettings(f"{tmp_path}/checkpoint", state_partitions=2, in_order=True)
    metrics = monitoring.get_health_table(spark, f"{tmp_path}/health")
    with stopping(
        monitoring.start_batch_health(inbox.stream, metrics, stream)
    ) as queries:
        inbox.send(
            [
                make_message("k", 1, 3),
                make_message("k", 2_001, 4),
                make_heartbeat(4_000),
            ],
            *queries,
        )
        assert (
            max(
                state.numStateStoreInstances
                for state in get_state_operator_metrics(queries[0])
            )
            == 2
        )
    assert to_multiset(metrics.read(), "batch_ms", "total_hits") == {
        (2_000, 3): 1,
        (4_000, 7): 1,
    }
