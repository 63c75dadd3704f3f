"""A hand-computed example timeline and a pure-Python reference implementation of the meter."""

from collections import Counter

from hitmeter import MeterSettings
from tests.support import make_message, parse_payload

TIMELINE = [
    make_message("future", 100, 2, event_ms=99_000),
    make_message("net", 100, 4),
    make_message("a", 500, 3),
    make_message("a", 1_500, 4),
    make_message("net", 2_100, -4),
    make_message("a", 4_100, 5),
    make_message("edge", 11_000, 9, event_ms=2_000),
    make_message("late", 11_000, 6, event_ms=2_001),
]

# Expected counts per key as (first tick, last tick, count), with ticks in seconds.
# The key `edge` is dropped because its event time is exactly at the staleness cutoff.
TIMELINE_COUNTS = Counter(
    (key, tick_s * 1_000, count)
    for key, tick_ranges in {
        "a": [(2, 4, 7), (6, 10, 12), (12, 14, 5), (16, 32, 0)],
        "late": [(12, 20, 6), (22, 38, 0)],
        "future": [(2, 10, 2), (12, 28, 0)],
        "net": [(2, 2, 4), (4, 10, 0), (12, 12, -4), (14, 30, 0)],
    }.items()
    for first_s, last_s, count in tick_ranges
    for tick_s in range(first_s, last_s + 1, 2)
)


def brute_force_counts(rows, settings=MeterSettings()):
    """Return every (key, tick, count) the meter should emit for the given `request_messages` rows."""
    window_ms = settings.window_ms
    slide_ms = settings.slide_ms
    counts = {}
    for *_, key, payload, arrival_ms in rows:
        if key is None or not parse_payload(payload):
            continue
        event_ms, hits = parse_payload(payload)
        batch_ms = arrival_ms // slide_ms * slide_ms + slide_ms
        if event_ms > batch_ms - window_ms:
            for tick_ms in range(
                batch_ms, batch_ms + 3 * window_ms - 2 * slide_ms + 1, slide_ms
            ):
                counts[key, tick_ms] = counts.get((key, tick_ms), 0) + hits * (
                    tick_ms < batch_ms + window_ms
                )
    return Counter((*key_and_tick, count) for key_and_tick, count in counts.items())
