"""Generators for small test tables with a high density of edge cases.

All data is synthetic, including the deliberately malformed keys, payloads and bodies. Key
cardinality is low and timestamps fall on or near boundaries, so ties, hits that cancel out,
duplicates and overlaps are common.
"""

import datetime as dt
import random

from hitmeter.functions.ticks import DAY_MS, HOUR_MS, midnight_ms
from hitmeter.operators.windows import MIN_STEPS_PER_SPAN
from hitmeter.plans.store import DUMPED_AT_MS
from hitmeter.plans.streams import MIDNIGHT_MS
from hitmeter.sources import tables
from tests.support import form_encode

GROUPS = ["search", "Search", "a:b c", ""]
CLIENTS = ["hot", "hot ", "", "é+~*", "e\u0301", "\U0001f600", "～", "null", "stranger"]
SITES = [
    "hq",
    "HQ",
    "eu west",
    "edge:7",
    "",
    "annex",
    "kiosk",
    "retired",
    "standby",
    "pop-up",
]
EDGE_CASE_KEYS = [
    None,
    "",
    "null",
    "a:b:c",
    "search:%zz",
    "search:%68ot",
    "search:%C3",
    ":%EF%BF%BD",
]
EDGE_CASE_PAYLOADS = [
    None,
    "",
    "{t}",
    "{t},",
    ",1",
    " {t},1",
    "{t},1\n",
    "{t},1.5",
    "{t},１",
    "{t},9223372036854775808",
    "+{t},+007,extra\nline",
    "{t}000,2",
    "-1,3",
]
EDGE_CASE_BODIES = [
    None,
    "",
    "{}",
    '{"count":07}',
    '{"count": 1}',
    '{"count":1}\n',
    '{"count":0}',
]
HITS = [-7, -3, 0, 1, 1, 2, 3, 3, 7, 40, 101]
SPAN_MS = 2_000 * MIN_STEPS_PER_SPAN


def generate_tables(seed):
    """Generate rows for every input table."""
    rng = random.Random(seed)
    return {
        tables.REQUEST_MESSAGES: _generate_messages(rng),
        tables.BROKER_RECORDS: _generate_broker_records(rng),
        tables.REQUEST_LOG: _generate_request_log(rng),
        tables.COUNTER_WRITES: _generate_counter_writes(rng),
        tables.COUNTER_STORE: _generate_counter_store(rng),
        tables.LIMIT_CHECKS: _generate_calls(rng),
        tables.API_ACCOUNTS: _generate_accounts(rng),
        tables.ABUSE_REVIEWS: _generate_abuse_reviews(rng),
        tables.RATE_LIMITS: _generate_limits(rng),
        tables.SITE_SETTINGS: [
            ("hq", None, None, None),
            ("HQ", 7_500, 1_500, 1_500),
            ("eu west", 4_000, 4_000, 4_000),
            ("edge:7", 30_000, None, 2_000),
            ("", 1_000, 250, 250),
            ("idle", 10_000, 2_000, None),
            ("annex", 9_000, 2_000, 2_000),
            ("kiosk", 500, 250, 250),
            ("retired", 10_000, 0, 0),
            ("standby", 12_000, 4_000, None),
        ],
    }


def _random_time_near(rng, anchors_ms, max_offset_s):
    """Return a random timestamp near one of `anchors_ms`, usually on or near a second boundary."""
    base_ms = rng.choice(anchors_ms) + 1_000 * rng.randint(-max_offset_s, max_offset_s)
    return base_ms + rng.choice([0, 0, 0, 1, -1, 500])


def _random_topic_time(rng):
    return _random_time_near(
        rng, [MIDNIGHT_MS, MIDNIGHT_MS // SPAN_MS * SPAN_MS], rng.choice([15, 150])
    )


def _random_client(rng):
    return rng.choice(["hot"] * 4 + CLIENTS)


def _key(rng):
    return f"{form_encode(rng.choice(['search'] * 3 + GROUPS))}:{form_encode(_random_client(rng))}"


def _maybe_null(rng, value):
    return None if rng.random() < 0.05 else value


def _with_duplicates(rng, rows):
    rows = rows + rng.choices(rows, k=len(rows) // 8)
    rng.shuffle(rows)
    return rows


def _generate_messages(rng):
    rows = []
    for _ in range(900):
        arrival_ms = _random_topic_time(rng)
        batch_ms = arrival_ms // 2_000 * 2_000 + 2_000
        lags = [0] * 8 + [60_000, 60_001, -10_000, -10_001, -200_000, 20_000]
        boundary_times = [batch_ms - 10_000, batch_ms - 9_999]
        event_ms = rng.choice([arrival_ms - lag for lag in lags] + boundary_times)
        payload = f"{event_ms},{rng.choice([*HITS, 5_000_000_000])}"
        if rng.random() < 0.1:
            template = rng.choice(EDGE_CASE_PAYLOADS)
            payload = template and template.format(t=event_ms)
        key = rng.choice(EDGE_CASE_KEYS) if rng.random() < 0.1 else _key(rng)
        log_position = rng.choice([0, 1 << 16, 1 << 33]) + rng.randint(
            -60, 60
        ), rng.randint(0, 1)
        rows.append((*log_position, rng.choice([-1, 2, 7]), key, payload, arrival_ms))
        if rng.random() < 0.2:
            redelivery_ms = arrival_ms + rng.choice([1, 2_000, 7_000, 150_000])
            rows.append(
                (*log_position, rng.choice([-1, 2, 7]), key, payload, redelivery_ms)
            )
    return _with_duplicates(rng, rows)


def _generate_broker_records(rng):
    fragments = [
        b"a:b",
        b"\xef\xbb\xbf",
        b"\r\n",
        b"\xff",
        b"\xe2\x82",
        b"\xed\xa0\x80",
        "é".encode(),
    ]
    topics = ["usage.requests"] * 4 + [
        "Usage.requests",
        "usage.requests.v2",
        "usageXrequests",
    ]
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.UTC)

    def random_bytes():
        return _maybe_null(rng, b"".join(rng.choices(fragments, k=rng.randint(0, 3))))

    def random_append_time():
        return epoch + dt.timedelta(microseconds=rng.randint(-5_000, 5_000))

    return [
        (
            n,
            rng.choice(topics),
            n % 3,
            random_bytes(),
            random_bytes(),
            random_append_time(),
        )
        for n in range(200)
    ]


def _generate_request_log(rng):
    midnight = midnight_ms(dt.date(2025, 3, 4))
    anchors_ms = [
        0,
        midnight,
        midnight + DAY_MS,
        midnight + HOUR_MS,
        midnight // SPAN_MS * SPAN_MS,
    ]
    rows = []
    for request_id in rng.sample(range(-900, 900), 1_500):
        if rng.random() < 0.75:
            event_ms = _random_time_near(rng, anchors_ms, rng.choice([8, 40]))
        else:
            event_ms = midnight + HOUR_MS * rng.randint(-200, 170)
        rows.append(
            (
                request_id,
                rng.choice(SITES),
                _maybe_null(rng, rng.choice(["search"] * 3 + GROUPS)),
                _maybe_null(rng, _random_client(rng)),
                _maybe_null(rng, event_ms),
                _maybe_null(rng, rng.choice(HITS)),
                event_ms + rng.choice([0, 0, 0, -1_000, 8_000, DAY_MS, 3 * DAY_MS]),
                rng.choice([None, f"addr-{rng.randint(0, 40_000)}"]),
            )
        )
    return _with_duplicates(rng, rows)


def _random_doc_id(rng):
    return (
        "foreign"
        if rng.random() < 0.03
        else f"{_key(rng)}:{form_encode(rng.choice(SITES[:5]))}"
    )


def _random_body(rng):
    return (
        rng.choice(EDGE_CASE_BODIES)
        if rng.random() < 0.2
        else f'{{"count":{rng.choice([-2, 5, 9])}}}'
    )


def _generate_counter_writes(rng):
    rows = []
    for write_id in rng.sample(range(-900, 900), 1_200):
        tick_ms = _random_topic_time(rng)
        op = rng.choice(["upsert"] * 6 + ["delete", "delete", "touch"])
        ttl_s = rng.choice([10, 10, 10, 4, 2, 1, 0, -1, None, 4_000])
        received_ms = tick_ms + rng.choice([0, 1, 1_000, 5_000, 60_000, -3_000])
        rows.append(
            (
                write_id,
                _random_doc_id(rng),
                tick_ms,
                op,
                _random_body(rng),
                ttl_s,
                received_ms,
            )
        )
    return _with_duplicates(rng, rows)


def _generate_counter_store(rng):
    def random_write_time():
        return rng.choice(
            [
                _random_time_near(rng, [DUMPED_AT_MS], 12),
                _random_topic_time(rng),
                MIDNIGHT_MS + DAY_MS,
            ]
        )

    doc_ids = sorted({_random_doc_id(rng) for _ in range(300)})
    return [
        (
            doc_id,
            _random_body(rng),
            random_write_time(),
            rng.choice([10, 4, 0, -1, None]),
        )
        for doc_id in doc_ids
    ]


def _generate_calls(rng):
    def make_request():
        group = rng.choice(["search"] * 3 + GROUPS)
        hits = rng.choice(HITS)
        return _maybe_null(rng, (_maybe_null(rng, group), _maybe_null(rng, hits)))

    def make_limit_check(check_id):
        requests = _maybe_null(rng, [make_request() for _ in range(rng.randint(0, 4))])
        return (
            check_id,
            _maybe_null(rng, _random_client(rng)),
            _random_topic_time(rng),
            requests,
        )

    return _with_duplicates(
        rng, [make_limit_check(check_id) for check_id in range(500)]
    )


def _generate_accounts(rng):
    names = CLIENTS[:-1] + [f"sub-{n}" for n in range(40)]
    tiers = ["free", "free", "standard", "standard", "trial", None]
    parents = [*names, None, None, "closed"]
    return [
        (name, "standard" if name == "hot" else rng.choice(tiers), rng.choice(parents))
        for name in names
    ]


def _generate_abuse_reviews(rng):
    def random_review_time():
        return dt.datetime(2025, 3, rng.randint(22, 24), tzinfo=dt.UTC)

    return [
        (n, _random_client(rng), random_review_time(), rng.choice([True, False, None]))
        for n in range(12)
    ]


def _generate_limits(rng):
    pairs = [(group, tier) for group in GROUPS for tier in ("standard", "free")]
    values = [(60, 150)] + [
        (rng.choice([None, -3, 0, 7, 45]), rng.choice([None, -3, 0, 50]))
        for _ in pairs[2:]
    ]
    return [(n, *pair, *limits) for n, (pair, limits) in enumerate(zip(pairs, values))]
