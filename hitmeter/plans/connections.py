"""Jobs for the meter's integrations: producers, the consumer group and store writers."""

from __future__ import annotations

import logging
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hitmeter.functions.documents import parse_count
from hitmeter.operators.admission import parse_requests
from hitmeter.scratch import new_output_path
from hitmeter.settings import DEFAULT_TOPIC, DEFAULT_SETTINGS, MeterSettings
from hitmeter.sources import topics
from hitmeter.sources.recording import RecordingWriter, read_recorded_writes
from hitmeter.sources.stores import ExternalStore
from hitmeter.sources.tables import API_ACCOUNTS, BROKER_RECORDS, LIMIT_CHECKS
from hitmeter.streaming import meter
from hitmeter.streaming.consumer_groups import ConsumerGroup
from hitmeter.streaming.producing import LoadGenerator, start_publishing_calls
from hitmeter.streaming.replay import (
    Replay,
    resolve_job_locations,
    play,
    build_replay_settings,
)

logger = logging.getLogger(__name__)

# 2025-03-11, at 18:00 and at 23:30 UTC.
EVENING_MS = 1_741_716_000_000
NIGHT_MS = 1_741_735_800_000


def generate_test_load(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    groups: int = 2,
    period_ms: int = 1_000,
    max_hits: int = 10,
    duration_ms: int = 30_000,
    start_ms: int = NIGHT_MS,
) -> DataFrame:
    """Publish random hits for every account and test group each period to load test a meter.

    The clock is simulated, and `<output>/topic` can be consumed while it is being written.
    """
    topic = topics.FolderTopic(
        spark, f"{output or new_output_path(spark, 'load')}/topic"
    )
    clients = API_ACCOUNTS.read(spark, data_dir)
    LoadGenerator(groups, period_ms, max_hits).run(
        clients, topic, duration_ms, start_ms
    )
    return parse_requests(topic.read()).select(
        "tracking_key", "event_ms", "hits", "payload"
    )


def resume_consumer_group(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    group: str | None = None,
    topic: str = DEFAULT_TOPIC,
    stop_ms: int = EVENING_MS,
    new_window_ms: int = 30_000,
    settings: MeterSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Restart the meter with a new window size and checkpoint, resuming from committed offsets.

    The first run reads each partition until its first record at or after `stop_ms`. The second
    and third runs have access to the whole topic, and the third finds no unread records. Each
    run writes its counters to `<output>/run-<number>`. Returns the run history recorded in
    `<output>/groups`.
    """
    output, scratch = resolve_job_locations(spark, output)
    consumer_group = ConsumerGroup(spark, f"{output}/groups", topic, group)
    records = topics.decode_records(BROKER_RECORDS.read(spark, data_dir), topic)
    offset = F.col("message_offset")
    new_settings = replace(settings, window_ms=new_window_ms)
    after_cutoff = records.filter(F.col("arrival_ms") >= stop_ms).groupBy(
        "topic_partition"
    )
    initial_records = (
        records.join(
            after_cutoff.agg(F.min(offset).alias("end")), "topic_partition", "left"
        )
        .filter(F.isnull("end") | (offset < F.col("end")))
        .drop("end")
    )

    for run_number, (run_records, run_settings) in enumerate(
        [(initial_records, settings), (records, new_settings), (records, new_settings)],
        1,
    ):
        stream_settings = build_replay_settings(
            f"{scratch.checkpoint}/run-{run_number}"
        )
        run = consumer_group.join(stream_settings, run_settings)
        replay = meter.replay_for_meter(
            run.unread(run_records), stream_settings, run_settings
        )
        query_args = (
            replay.stream(),
            f"{output}/run-{run_number}",
            stream_settings,
            run_settings,
        )
        play(
            partial(meter.start_change_log, *query_args, acknowledge=run.acknowledge),
            replay,
        )
    return consumer_group.runs()


def stream_calls_to_store(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: MeterSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Run the producer, meter and store end to end, and return the writes the store recorded.

    Calls are published to `<output>/topic` and metered as they arrive. The numbers of store
    connections opened and micro-batches written are saved to `<output>/report`.
    """
    output, stream_settings = resolve_job_locations(spark, output)
    replay = Replay(spark, stream_settings, LIMIT_CHECKS, instant="check_ms")
    replay.queue(LIMIT_CHECKS.read(spark, data_dir))
    replay.tick_through(
        replay.last_tick_ms(settings.slide_ms)
        + meter.drain_ms(stream_settings, settings)
    )
    topic = topics.FolderTopic(spark, f"{output}/topic")
    store = ExternalStore(spark, partial(RecordingWriter, f"{output}/store"))

    def start_queries() -> list[StreamingQuery]:
        producer_queries = start_publishing_calls(
            replay.stream(), topic, stream_settings
        )
        query_args = (topic.stream(), store, stream_settings, settings)
        return producer_queries + meter.start_store_writer(*query_args, every_tick=True)

    play(start_queries, replay)
    metrics = {
        "connections": store.connections_opened,
        "micro_batches": store.batches_written,
    }
    logger.info(
        "the store took %(connections)d connections for %(micro_batches)d batches",
        metrics,
    )
    report = spark.range(1).select(
        *(F.lit(value).alias(name) for name, value in metrics.items())
    )
    report.write.parquet(f"{output}/report", "append")
    hit_count = F.zeroifnull(parse_count(F.col("body"))).alias("hit_count")
    recorded_writes = read_recorded_writes(spark, f"{output}/store")
    return recorded_writes.select("doc_id", "tick_ms", "op", hit_count).distinct()
