"""Test admission, window counts and counter changes against hand-computed and brute-force results."""

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hitmeter import MeterSettings
from hitmeter.operators import capacity, windows
from hitmeter.operators.admission import get_accepted_requests, get_valid_requests
from hitmeter.sources.tables import REQUEST_MESSAGES
from tests.support import to_multiset, make_message
from tests.timeline import TIMELINE, TIMELINE_COUNTS, brute_force_counts

WINDOW_SETTINGS = [
    (10_000, 2_000),
    (2_000, 2_000),
    (7_500, 1_500),
    (70_000, 2_000),
    (600_000, 2_000),
]


def make_accepted_requests_df(spark, rows, settings=MeterSettings()):
    return get_accepted_requests(
        spark.createDataFrame(rows, REQUEST_MESSAGES.schema), settings
    )


# Time 0 is a span and block boundary for any settings, so these messages cross both boundaries.
messages_strategy = st.lists(
    st.builds(
        lambda key, arrival, lag, hits: make_message(
            key, 500 * arrival, hits, 500 * (arrival - lag)
        ),
        key=st.sampled_from("ab"),
        arrival=st.integers(-120, 120),
        lag=st.integers(-2, 22),
        hits=st.integers(-2, 3),
    ),
    min_size=12,
    max_size=40,
)


def test_counts_match_hand_computed_timeline(spark):
    assert (
        to_multiset(windows.usage_counts(make_accepted_requests_df(spark, TIMELINE)))
        == TIMELINE_COUNTS
    )
    assert brute_force_counts(TIMELINE) == TIMELINE_COUNTS


@pytest.mark.parametrize("shape", WINDOW_SETTINGS)
@given(rows=messages_strategy)
def test_counts_match_brute_force(spark, shape, rows):
    settings = MeterSettings(*shape)
    counts_df = windows.usage_counts(
        make_accepted_requests_df(spark, rows, settings), settings
    )
    assert to_multiset(counts_df) == brute_force_counts(rows, settings)


@given(rows=messages_strategy)
def test_block_and_run_strategies_produce_same_previous_counts(spark, rows):
    block_counts, run_counts = (
        to_multiset(
            windows.compute_tick_counts(
                make_accepted_requests_df(spark, rows), tail_ms=tail_ms
            )
        )
        for tail_ms in (2_000, F.lit(2_000))
    )
    assert block_counts == run_counts


@given(rows=messages_strategy)
def test_sliding_sum_with_zero_markers_matches_brute_force(spark, rows):
    with_markers_df = windows.union_zero_markers(make_accepted_requests_df(spark, rows))
    assert to_multiset(
        windows.compute_sliding_sum(with_markers_df)
    ) == brute_force_counts(rows)


def run_window_comparison(spark, rows, windows_ms):
    requests_df = get_valid_requests(
        spark.createDataFrame(rows, REQUEST_MESSAGES.schema)
    )
    return capacity.compare_windows(requests_df, windows_ms)


@given(rows=messages_strategy)
def test_windows_with_shared_spans_match_brute_force(spark, rows):
    expected = {}
    for window_ms in capacity.CANDIDATE_WINDOWS_MS:
        counts = [
            count for _, _, count in brute_force_counts(rows, MeterSettings(window_ms))
        ]
        num_deletes = counts.count(0)
        expected[
            window_ms, len(counts) - num_deletes, num_deletes, max(counts, default=None)
        ] = 1
    comparison_df = run_window_comparison(spark, rows, capacity.CANDIDATE_WINDOWS_MS)
    assert (
        to_multiset(comparison_df, "window_ms", "upserts", "deletes", "peak_count")
        == expected
    )


def test_window_comparison_handles_null_empty_duplicate_and_stale_rows(spark):
    rows = [
        *(2 * [make_message("", 0, 3, event_ms=0)]),
        make_message("too old for any", 0, event_ms=-2_000),
        make_message(None, 0),
        (0, 0, 0, "no payload", None, 0),
    ]
    assert to_multiset(run_window_comparison(spark, rows, [4_000, 2_000, 4_000])) == {
        (2_000, 0, 3, 0, 0, None): 1,
        (4_000, 2, 1, 2, 3, 6): 1,
    }
    assert to_multiset(run_window_comparison(spark, [], [2_000])) == {
        (2_000, 0, 0, 0, 0, None): 1
    }


def test_count_exceeding_64_bits_raises_overflow_error(spark):
    rows = [make_message("k", 0, 2**62), make_message("k", 2_000, 2**62)]
    with pytest.raises(Exception, match="ARITHMETIC_OVERFLOW"):
        windows.usage_counts(make_accepted_requests_df(spark, rows)).collect()
