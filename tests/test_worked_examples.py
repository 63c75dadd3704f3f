"""Small hand-computed examples covering each job's edge cases: ties, expiry and refunds."""

import datetime as dt
from collections import Counter

import pytest

from hitmeter.functions.ticks import DAY_MS, HOUR_MS
from hitmeter.plans import capacity, delivery, limits, metering, store, usage
from hitmeter.sources import tables
from tests.support import make_log_row, make_message, write_tables

EPOCH = dt.date(1970, 1, 1)
DUMPED_AT_MS = store.DUMPED_AT_MS


def make_tick_range(first_s, last_s):
    return range(first_s * 1_000, last_s * 1_000 + 1, 2_000)


def body(count):
    return f'{{"count":{count}}}'


RATE_LIMIT_INPUTS = {
    tables.API_ACCOUNTS: [("c", "free", None)],
    tables.RATE_LIMITS: [(1, "g", "free", 10, 11), (2, "h", "free", 0, None)],
}

# g:a ties with g:b and is refunded a batch later. The last message is stale by one millisecond.
TRAFFIC_INPUTS = {
    tables.REQUEST_MESSAGES: [
        make_message("g:a", 1_999, 5),
        make_message("g:a", 2_000, -5),
        make_message("g:b", 0, 5),
        make_message("refund", 0, -2),
        make_message("g:b", 1_000, 9, event_ms=-8_000),
    ]
}
TRAFFIC_EXPECTED = {
    capacity.peak_usage_per_key: [
        ("g:a", 5, 2_000, 6, 0),
        ("g:b", 5, 2_000, 5, 5),
        ("refund", -2, 2_000, 5, -2),
    ],
    capacity.top_keys_per_tick: [
        (2_000, 1, "g:a", 5, 0.5),
        (2_000, 2, "g:b", 5, 0.5),
        *((tick, 1, "g:b", 5, 1.0) for tick in make_tick_range(4, 10)),
    ],
    capacity.group_usage_per_tick: [
        ("g", 2_000, 10, 2, 5),
        *(("g", tick, 5, 2, 5) for tick in make_tick_range(4, 10)),
        ("g", 12_000, -5, 1, -5),
    ],
    capacity.store_write_load: [
        (2_000, 3, 0, 0, 0, 0),
        (4_000, 0, 0, 2, 1, 0),
        *((tick, 0, 0, 2, 0, 1) for tick in make_tick_range(6, 10)),
        (12_000, 1, 0, 0, 2, 0),
        (14_000, 0, 0, 0, 1, 2),
        *((tick, 0, 0, 0, 0, 3) for tick in make_tick_range(16, 28)),
        (30_000, 0, 0, 0, 0, 1),
    ],
    capacity.window_size_sweep: [
        (2_000, 1, 4, 1, 1, 5),
        (10_000, 4, 1, 12, 31, 5),
        (30_000, 5, 0, 32, 101, 14),
        (60_000, 5, 0, 62, 206, 14),
        (600_000, 5, 0, 602, 2_096, 14),
    ],
    metering.changed_counters_only: [
        ("g:a:hq", 2_000, 5, "changed"),
        ("g:a:hq", 4_000, 0, "cleared"),
        ("g:a:hq", 12_000, -5, "changed"),
        ("g:a:hq", 14_000, 0, "cleared"),
        ("g:b:hq", 2_000, 5, "changed"),
        ("g:b:hq", 10_000, 5, "renewed"),
        ("g:b:hq", 12_000, 0, "cleared"),
        ("refund:hq", 2_000, -2, "changed"),
        ("refund:hq", 10_000, -2, "renewed"),
        ("refund:hq", 12_000, 0, "cleared"),
    ],
}

# One request arrives early, is redelivered, and is retried twice. Then the receiver stalls.
DELIVERY_INPUTS = {
    tables.REQUEST_MESSAGES: [
        make_message("k", 0, 3, event_ms=1, offset=1),
        make_message("k", 500, 3, event_ms=1, offset=1),
        make_message("k", 9_999, 3, event_ms=1, offset=4),
        make_message("k", 19_999, 3, event_ms=1, offset=5),
        make_message("k", 30_000, -7, event_ms=22_000, offset=7),
        make_message(None, 39_999, offset=8),
        make_message(None, 40_000, offset=9),
    ]
}
DELIVERY_EXPECTED = {
    delivery.lateness_profile: [(0, 0, 5, 2, 1, 8_000, 19_998, 19_998)],
    delivery.stale_loss_by_key: [("k", 5, 2, -4, 0.4, 8_000)],
    delivery.redelivery_overcount: [("k", 3, 1, 1, 1, 6)],
    delivery.offset_gaps: [(0, 2, 3, 2, 0, 9_999), (0, 6, 6, 1, 19_999, 30_000)],
    delivery.receiver_stalls: [(0, 19_999, 30_000, 2, 1, -7)],
    delivery.arrival_vs_event_drift: [
        *(("k", tick, 6, 12, -6) for tick in make_tick_range(2, 8)),
        ("k", 10_000, 9, 12, -3),
        *(("k", tick, 3, 0, 3) for tick in make_tick_range(12, 18)),
        *(("k", tick, 0, -7, 7) for tick in make_tick_range(24, 32)),
    ],
}

# Site a writes a late correction for a tick and renews its counter exactly at expiry.
# Site b shortens its counter's TTL and lets it expire.
COUNTER_WRITES_INPUTS = RATE_LIMIT_INPUTS | {
    tables.COUNTER_WRITES: [
        (1, "g:c:a", 0, "upsert", body(9), 10, 0),
        (2, "g:c:a", 0, "upsert", body(4), 10, 3_000),
        (3, "g:c:a", 10_000, "upsert", "{}", 10, 10_000),
        (4, "g:c:a", 12_000, "delete", None, None, 12_000),
        (5, "g:c:b", 0, "upsert", body(4), 30, 0),
        (6, "g:c:b", 2_000, "upsert", body(4), 2, 2_000),
        (7, "g:c:b", 6_000, "upsert", body(-1), 4, 6_000),
    ],
    tables.COUNTER_STORE: [("g:c:a", body(1), 12_001, 5), ("g:c:b", body(1), 6_000, 5)],
    tables.LIMIT_CHECKS: [
        (1, "c", 2_999, [("g", 3)]),
        (2, "c", 4_000, [("g", 3), ("g", 3)]),
        (3, "c", 12_000, [("h", 1), ("g", 11)]),
        (4, None, 0, [("g", 99)]),
    ],
}
COUNTER_WRITES_EXPECTED = {
    store.counters_as_of: [
        (0, "g:c:a", body(4), 0, 10_000),
        (0, "g:c:b", body(4), 0, 30_000),
        (10_000, "g:c:a", "{}", 10_000, 20_000),
    ],
    store.cross_site_totals: [
        ("g:c", tick, *metrics, "a")
        for tick, metrics in zip(
            make_tick_range(0, 10), [(2, 8), (2, 8), (1, 4), (2, 3), (2, 3), (1, 0)]
        )
    ],
    store.counter_lifetimes: [
        ("g:c:a", 0, 12_000, 2, 4, "delete"),
        ("g:c:b", 0, 4_000, 2, 4, "expiry"),
        ("g:c:b", 6_000, 10_000, 1, -1, "expiry"),
    ],
    store.meter_outages: [("b", 2_000, 6_000, 1, 4)],
    store.compact_counter_log: [
        ("g:c:a", 0, 10_000, body(4), 1),
        ("g:c:a", 10_000, 12_000, "{}", 1),
        ("g:c:b", 0, 4_000, body(4), 2),
        ("g:c:b", 6_000, 10_000, body(-1), 1),
    ],
    store.merge_counter_writes: [
        ("g:c:a", body(1), 12_001, 5),
        ("g:c:b", body(-1), 6_000, 4),
    ],
    store.counter_lookups: [
        (1, "g", 2, 8, 2_999),
        (2, "g", 1, 4, 4_000),
        (3, "g", 0, 0, None),
        (3, "h", 0, 0, None),
    ],
    store.stale_view_reads: [(1, "g", 8, 13)],
    store.limit_decisions: [
        (1, False, 1, "g", 1),
        (2, True, 0, None, None),
        (3, False, 2, "g", 1),
        (4, True, 0, None, None),
    ],
}

COUNTER_STORE_INPUTS = {
    tables.COUNTER_STORE: [
        ("foreign", body(0), 0, 1),
        ("just:gone", None, DUMPED_AT_MS - 1_000, 1),
        ("just:alive", body(-1), DUMPED_AT_MS - 999, 1),
        ("padded:body", '{"count":01}', DUMPED_AT_MS, 1),
        ("zero:forever", body(0), DUMPED_AT_MS, 0),
        ("just:ahead", body(1), DUMPED_AT_MS + 1, 1),
    ]
}
COUNTER_STORE_EXPECTED = {
    store.sweep_counter_store: [
        ("foreign", "foreign", 0, 1_000, False),
        ("just:gone", "expired", None, DUMPED_AT_MS, True),
        ("just:alive", "live", -1, DUMPED_AT_MS + 1, False),
        ("padded:body", "bad_body", None, DUMPED_AT_MS + 1_000, False),
        ("zero:forever", "zero", 0, None, True),
        ("just:ahead", "future", 1, DUMPED_AT_MS + 1_001, False),
    ]
}

# Client c exceeds its limit only when both sites are summed, and is refunded exactly one window
# after its first request.
REQUEST_LOG_INPUTS = RATE_LIMIT_INPUTS | {
    tables.REQUEST_LOG: [
        *[make_log_row(1, 0, 6, site="a")] * 2,
        make_log_row(2, 2_000, 5, site="b"),
        make_log_row(3, 2_000, 1, site="b"),
        make_log_row(4, 10_000, -2, site="a"),
        make_log_row(5, 0, 3, client="x", site="a"),
        make_log_row(6, 5, None, client=None),
    ]
}
REQUEST_LOG_EXPECTED = {
    usage.long_window_usage: [
        *(
            ("g", "c", tick, count)
            for tick, count in [(2_000, 6), (4_000, 12), (12_000, 10)]
        ),
        *(
            ("g", "c", DAY_MS + tick, n)
            for tick, n in [(2_000, 4), (4_000, -2), (12_000, 0)]
        ),
        ("g", "x", 2_000, 3),
        ("g", "x", DAY_MS + 2_000, 0),
    ],
    usage.multi_window_usage: [
        (1, 6, 6, 6, 6),
        (2, 6, 12, 12, 12),
        (3, 6, 12, 12, 12),
        (4, -2, 4, 10, 10),
        (5, 3, 3, 3, 3),
    ],
    usage.usage_rollup: [
        (date, site, group, *metrics)
        for site, metrics in {"a": (3, 7, 2), "b": (2, 6, 1), None: (5, 13, 2)}.items()
        for date in (EPOCH, None)
        for group in ("g", None)
    ],
    limits.usage_without_limit: [
        ("x", "g", "no_account", 1, 3, 0),
        (None, "g", "anonymous", 1, 0, 5),
    ],
    limits.limit_breach_episodes: [("g", "c", 4_000, 10_000, 12, 4_000, 10)],
    limits.retry_after_times: [
        ("g", "c", tick, 2, 12_000 - tick) for tick in make_tick_range(4, 10)
    ],
    limits.cross_site_breaches: [
        ("g", "c", tick, 12, 2, 6, 10) for tick in make_tick_range(4, 10)
    ],
    limits.limit_what_if: [
        ("g", "free", 50, 5, 1, 1, 5),
        ("g", "free", 75, 7, 1, 1, 4),
        ("g", "free", 100, 10, 1, 1, 4),
        ("g", "free", 150, 15, 1, 0, 0),
        ("g", "free", 200, 20, 1, 0, 0),
    ],
    limits.recommend_limits: [("g", "free", 1, 12, 12, 0, 10)],
    limits.daily_quota_exhaustion: [("g", "c", EPOCH, 3, 2_000, 1, 10, 11)],
    limits.fair_share_shedding: [
        ("g", 0, "c", 12, 9.0, 9.0),
        ("g", 0, "x", 3, 9.0, 3.0),
    ],
}

# The baseline hours have mean 2 and standard deviation 1, so one client's z-score is exactly 3.
HOURLY_USAGE_INPUTS = {
    tables.REQUEST_LOG: [
        make_log_row(
            10 * final_hits + hour, hour * HOUR_MS, hits, client=f"to {final_hits}"
        )
        for final_hits in (5, 6)
        for hour, hits in enumerate([1, 3, 1, 3, 1, 3, final_hits])
    ]
}
HOURLY_USAGE_EXPECTED = {
    usage.usage_spikes: [("to 6", 6 * HOUR_MS, 6, 6, 2.0, 1.0, 4.0)]
}

EXAMPLES = [
    pytest.param(inputs, job, expected, id=job.__name__)
    for inputs, expected_by_job in [
        (TRAFFIC_INPUTS, TRAFFIC_EXPECTED),
        (DELIVERY_INPUTS, DELIVERY_EXPECTED),
        (COUNTER_WRITES_INPUTS, COUNTER_WRITES_EXPECTED),
        (COUNTER_STORE_INPUTS, COUNTER_STORE_EXPECTED),
        (REQUEST_LOG_INPUTS, REQUEST_LOG_EXPECTED),
        (HOURLY_USAGE_INPUTS, HOURLY_USAGE_EXPECTED),
    ]
    for job, expected in expected_by_job.items()
]


@pytest.mark.parametrize(("inputs", "job", "expected"), EXAMPLES)
def test_job_output_matches_worked_example(spark, tmp_path, inputs, job, expected):
    rows = job(spark, write_tables(tmp_path, inputs)).collect()
    rounded_rows = (
        tuple(round(x, 9) if isinstance(x, float) else x for x in row) for row in rows
    )
    assert Counter(rounded_rows) == Counter(expected)
