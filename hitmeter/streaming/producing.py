"""Long-running producers that publish incoming service calls and synthetic test load."""

from __future__ import annotations

import itertools
import time
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hitmeter.files import Journal
from hitmeter.functions.ticks import SECOND_MS
from hitmeter.operators.messages import encode_requests
from hitmeter.settings import StreamSettings
from hitmeter.sources.topics import Topic
from hitmeter.streaming.clock import CLOCK_COLUMN, with_watermarked_clock
from hitmeter.streaming.lateness import MonitoredInput, start_with_late_capture
from hitmeter.streaming.running import handle_if_any

# Test request groups are named with this prefix and a number starting at 1.
TEST_GROUP_PREFIX = "requestGroup"


def start_publishing_calls(
    calls: DataFrame, topic: Topic, stream: StreamSettings
) -> list[StreamingQuery]:
    """Start publishing one message per complete entry in `asks`, timestamped with the call time.

    Duplicate calls are published once. Every batch includes a heartbeat, so a meter's clock
    advances even for calls that produce no message. Calls later than `stream.lateness_ms` allows
    cannot be distinguished from duplicates and go to the side output instead.
    """
    journal = Journal(calls.sparkSession, f"{stream.checkpoint}/first_number")
    first_number = journal.first({"number": topic.next_number()})["number"]

    def publish_batch(batch: DataFrame, batch_id: int, latest_ms: int) -> None:
        requests = batch.select(
            "client", F.col("check_ms").alias("event_ms"), F.inline("asks")
        )
        messages = encode_requests(requests.dropna()).withColumnRenamed(
            "event_ms", "arrival_ms"
        )
        heartbeat = batch.sparkSession.range(latest_ms, latest_ms + 1, 1, 1).toDF(
            "arrival_ms"
        )
        with_heartbeat = messages.unionByName(heartbeat, allowMissingColumns=True)
        topic.publish(with_heartbeat, first_number + batch_id)

    unique_calls = with_watermarked_clock(
        calls, stream, "check_ms", ahead_ms=1
    ).dropDuplicates(["check_id", CLOCK_COLUMN])
    monitored = MonitoredInput.calls(calls, F.col("check_ms"))
    handler = partial(handle_if_any, handle=publish_batch, figures=[F.max("check_ms")])
    return [
        start_with_late_capture(unique_calls, [monitored], handler, stream, "producer")
    ]


@dataclass(frozen=True)
class LoadGenerator:
    """Generates one message of 1 to `max_hits` hits per client and test group every `period_ms`.

    Hit counts are derived from a hash, so they are deterministic across task retries.
    """

    groups: int = 2
    period_ms: int = SECOND_MS
    max_hits: int = 10
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.groups, self.period_ms, self.max_hits) < 1:
            raise ValueError("groups, period and greatest hits must all be at least 1")

    def messages_at(self, clients: DataFrame, event_ms: int) -> DataFrame:
        """Generate one period's messages for a DataFrame of distinct `client` names."""
        groups = F.lit(
            [f"{TEST_GROUP_PREFIX}{number + 1}" for number in range(self.groups)]
        )
        now_ms = F.lit(event_ms).cast("bigint")
        row_hash = F.xxhash64(F.lit(self.seed), now_ms, "request_group", "client")
        hits = F.pmod(row_hash, F.lit(self.max_hits)) + 1
        requests = clients.select(
            "client", F.explode(groups).alias("request_group")
        ).withColumns({"event_ms": now_ms, "arrival_ms": now_ms, "hits": hits})
        return encode_requests(requests.dropna())

    def run(
        self,
        clients: DataFrame,
        topic: Topic,
        duration_ms: int | None = None,
        start_ms: int | None = None,
    ) -> None:
        """Publish messages every period for `duration_ms`, or until stopped if it is None.

        If `start_ms` is given, time is simulated from that point without sleeping. Otherwise the
        wall clock is used, and an overdue period is timestamped with its actual publish time.
        """
        run_start_ms = _wall_clock_ms() if start_ms is None else start_ms
        first_number = topic.next_number()
        for period in itertools.count():
            event_ms = run_start_ms + period * self.period_ms
            if start_ms is None:
                time.sleep(max(0, event_ms - _wall_clock_ms()) / SECOND_MS)
                event_ms = max(event_ms, _wall_clock_ms())
            if duration_ms is not None and event_ms >= run_start_ms + duration_ms:
                return
            topic.publish(self.messages_at(clients, event_ms), first_number + period)


def _wall_clock_ms() -> int:
    return time.time_ns() // 1_000_000
