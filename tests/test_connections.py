"""Test producers, consumer groups and store connections reused across micro-batches."""

import time

import pyarrow.parquet as pq
import pytest

from hitmeter import MeterSettings
from hitmeter.files import Folder
from hitmeter.plans import connections
from hitmeter.sources.tables import API_ACCOUNTS, LIMIT_CHECKS, REQUEST_MESSAGES
from hitmeter.sources.topics import FolderTopic
from hitmeter.streaming.consumer_groups import ConsumerGroup
from hitmeter.streaming.lateness import read_late_calls
from hitmeter.streaming.producing import LoadGenerator, start_publishing_calls
from hitmeter.streaming.running import stopping
from tests.support import (
    FileStreamSource,
    to_multiset,
    form_encode,
    make_message,
    read_records,
)


def test_generated_load_covers_all_keys_with_uniform_independent_hits(
    spark, medium_dir, tmp_path
):
    load_df = connections.generate_test_load(
        spark, medium_dir, str(tmp_path), duration_ms=5_000
    )
    hits = {}
    for key, event_ms, hit_count, payload in load_df.collect():
        assert payload == f"{event_ms},{hit_count}"
        hits[key, (event_ms - connections.NIGHT_MS) / 1_000] = hit_count
    clients = [
        form_encode(row.client) for row in read_records(medium_dir, API_ACCOUNTS)
    ]
    keys = [f"requestGroup{group}:{client}" for group in (1, 2) for client in clients]
    assert load_df.count() == len(hits)
    assert set(hits) == {(key, period) for key in keys for period in range(5)}

    def is_near_ten_percent(outcomes):
        return abs(sum(outcomes) - len(outcomes) / 10) <= 2 * len(outcomes) ** 0.5

    assert all(
        is_near_ten_percent([n == x for x in hits.values()]) for n in range(1, 11)
    )
    assert is_near_ten_percent(
        [hits[k, n] == hits[k, n + 1] for k in keys for n in range(4)]
    )
    client_key_pairs = zip(keys, keys[len(clients) :])
    assert is_near_ten_percent([hits[a, 0] == hits[b, 0] for a, b in client_key_pairs])
    published_df = FolderTopic(spark, f"{tmp_path}/topic").read()
    assert len(to_multiset(published_df, "tracking_key", "topic_partition")) == len(
        keys
    )
    assert len(to_multiset(published_df, "topic_partition", "message_offset")) == len(
        hits
    )


def test_load_generator_is_paced_by_wall_clock(spark, tmp_path):
    topic = FolderTopic(spark, str(tmp_path))
    start_ms = time.time() * 1_000 - 1
    clients_df = spark.createDataFrame([("a",)], ["client"])
    LoadGenerator(groups=1, period_ms=1_500).run(clients_df, topic, duration_ms=3_000)
    sent_ms = sorted(row.arrival_ms for row in topic.read().collect())
    assert start_ms <= sent_ms[0] <= time.time() * 1_000 - 1_500
    assert len(sent_ms) <= 2 and all(ts >= start_ms + 1_500 for ts in sent_ms[1:])


def test_hot_key_offsets_are_contiguous_across_tasks(spark, tmp_path):
    count = 900_000
    topic = FolderTopic(spark, str(tmp_path))
    key_expr = "IF(id % 100 = 0, string(id), 'hot') AS tracking_key"
    topic.publish(
        spark.range(count).selectExpr(
            key_expr, "'' AS payload", "id % 3 AS arrival_ms"
        ),
        0,
    )
    assert (
        max(pq.read_metadata(path).num_rows for path in tmp_path.rglob("*.parquet"))
        < count / 2
    )
    assert [path.name for path in tmp_path.iterdir()] == ["0"]
    messages_pdf = (
        pq.read_table(tmp_path / "0").to_pandas().sort_values("message_offset")
    )
    assert len(messages_pdf) == count
    for _, partition in messages_pdf.groupby("topic_partition"):
        assert partition.message_offset.tolist() == list(range(len(partition)))
        assert partition.arrival_ms.is_monotonic_increasing


def test_calls_are_published_incrementally_and_deduplicated_across_restarts(
    spark, tmp_path, stream
):
    source = FileStreamSource(spark, tmp_path / "calls", LIMIT_CHECKS)
    topic = FolderTopic(spark, f"{tmp_path}/topic")
    first_call = (1, "a b", 500, [("g", 2), None, ("g", 3), (None, 4), ("h", None)])
    with stopping(start_publishing_calls(source.stream, topic, stream)) as queries:
        source.send([first_call, first_call, (2, None, 500, [("g", 9)])], *queries)
        assert to_multiset(topic.read(), "payload") == {("500,2",): 1, ("500,3",): 1}
    with stopping(start_publishing_calls(source.stream, topic, stream)) as queries:
        source.send(
            [first_call, (3, "a b", 500, [("g", -1)]), (4, "c", 600, None)], *queries
        )
    messages = topic.read().orderBy("message_offset").collect()
    assert {row.tracking_key for row in messages} == {"g:a+b"}
    assert [row.payload for row in messages][2:] == ["500,-1"]


def test_out_of_order_call_is_published_or_recorded_as_late(spark, tmp_path, stream):
    source = FileStreamSource(spark, tmp_path / "calls", LIMIT_CHECKS)
    topic = FolderTopic(spark, f"{tmp_path}/topic")
    with stopping(start_publishing_calls(source.stream, topic, stream)) as queries:
        source.send([(1, "c", 500, [("g", 1)])], *queries)
        source.send([(2, "c", 500, [("g", 2)]), (3, "c", 499, [("g", 3)])], *queries)
    assert to_multiset(topic.read(), "payload") == {("500,1",): 1, ("500,2",): 1}
    assert to_multiset(read_late_calls(spark, stream), "check_id") == {(3,): 1}


def test_offset_commit_is_idempotent_and_does_not_read_earlier_commits(
    spark, tmp_path, stream
):
    def make_batch(offset):
        return spark.createDataFrame(
            [make_message("k", 1, 5, offset=offset)], REQUEST_MESSAGES.schema
        )

    group = ConsumerGroup(spark, f"{tmp_path}/groups")
    run = group.join(stream, MeterSettings())
    run.acknowledge(make_batch(7), 0)
    original_files = {path: path.read_bytes() for path in tmp_path.rglob("*.parquet")}
    for path in original_files:
        # Deliberately corrupt the file so that any attempt to read it fails.
        path.write_bytes(b"made-up damage")
    for _ in range(2):
        run.acknowledge(make_batch(8), 1)
    for path, content in original_files.items():
        path.write_bytes(content)
    assert to_multiset(group.runs()) == {(1, 0, 7, 9, 2, 10): 1}


def test_offsets_are_aggregated_before_shuffle_to_single_partition(
    spark, tmp_path, stream, monkeypatch, capsys
):
    write_table = Folder.write_table

    def explain_and_write(folder, name, df):
        df.explain()
        write_table(folder, name, df)

    monkeypatch.setattr(Folder, "write_table", explain_and_write)
    rows = [make_message("k", 1, offset=n, partition=n) for n in range(20)]
    group = ConsumerGroup(spark, f"{tmp_path}/groups")
    run = group.join(stream, MeterSettings())
    run.acknowledge(spark.createDataFrame(rows, REQUEST_MESSAGES.schema), 0)
    last_stage, exchange, _ = capsys.readouterr().out.partition("Exchange")
    assert exchange and "Aggregate" not in last_stage
    assert group.positions() == {n: n + 1 for n in range(20)}
