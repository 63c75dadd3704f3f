"""Tests that blockwise operations match a full sort per key, regardless of block size."""

import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from hitmeter.operators import ordered
from tests.support import to_multiset

parametrize_block_size = pytest.mark.parametrize("block_size", [1, 7, 1_000])


@pytest.fixture
def series():
    """Return (position, value) pairs in ascending order for two keys, one of them null."""
    rng = random.Random(3)
    return {
        key: [
            (position, rng.randint(-9, 9))
            for position in sorted(rng.sample(range(-60, 60), size))
        ]
        for key, size in (("dense", 90), (None, 12))
    }


def make_series_df(spark, series):
    rows = [(key, *pair) for key, pairs in series.items() for pair in pairs]
    return spark.createDataFrame(rows, "key STRING, at BIGINT, value BIGINT")


def test_explode_ticks_handles_long_short_and_empty_intervals(spark):
    intervals = [
        (-7, 7),
        (3, 6),
        (4, 6),
        (9, 9),
        (0, 3 * (2 * ordered.TICKS_PER_ARRAY + 1)),
    ]
    ticks_df = ordered.explode_ticks(
        spark.createDataFrame(intervals, ["from_ms", "to_ms"]), 3
    )
    assert to_multiset(ticks_df) == Counter(
        (*bounds, tick)
        for bounds in intervals
        for tick in range(*bounds)
        if tick % 3 == 0
    )


@parametrize_block_size
def test_with_lead(spark, series, block_size):
    result_df = ordered.with_lead(
        make_series_df(spark, series), ["key"], "at", block_size, ["value"]
    )
    assert to_multiset(result_df) == Counter(
        (key, *pair, *next_pair)
        for key, pairs in series.items()
        for pair, next_pair in zip(pairs, [*pairs[1:], (None, None)])
    )


@parametrize_block_size
def test_merge_intervals(spark, series, block_size):
    expected = []
    for key, pairs in series.items():
        for position, value in pairs:
            if expected and expected[-1][0] == key and position <= expected[-1][2]:
                _, from_ms, _, total = expected.pop()
                expected.append((key, from_ms, position + 2, total + value))
            else:
                expected.append((key, position, position + 2, value))
    intervals_df = make_series_df(spark, series).selectExpr(
        "*", "at AS from_ms", "at + 2 AS to_ms"
    )
    merged_df = ordered.merge_intervals(
        intervals_df, ["key"], {"value": F.sum}, block_size
    )
    assert to_multiset(merged_df) == Counter(expected)


@parametrize_block_size
def test_with_running_total(spark, series, block_size):
    df = make_series_df(spark, series).dropna()
    result_df = ordered.with_running_total(df, "at", block_size, "value", "total")
    positions, values = zip(*series["dense"])
    assert to_multiset(result_df, "at", "total") == Counter(
        zip(positions, accumulate(values))
    )


@parametrize_block_size
def test_with_following_min(spark, series, block_size):
    df = make_series_df(spark, series).dropna()
    result_df = ordered.with_following_min(
        df, ["key"], ["at"], block_size, {"lowest": "value"}
    )
    pairs = series["dense"]
    assert to_multiset(result_df, "at", "lowest") == Counter(
        (
            position,
            min((value for other, value in pairs if other > position), default=None),
        )
        for position, _ in pairs
    )


def test_exact_percentiles_over_full_int64_range(spark):
    rng = random.Random(5)
    samples = {
        "one": [4],
        "ties": [0] * 50 + [1] * 50,
        "wide": [rng.randint(-(2**bits), 2**bits) for bits in range(63)]
        + [-(2**63), 2**63 - 1],
        "crowded": [2**60 + rng.randint(0, 99) for _ in range(301)],
    }
    rows = [
        (key, *entry)
        for key, values in samples.items()
        for entry in Counter(values).items()
    ]
    histogram_df = spark.createDataFrame(rows, ["key", "value", "n"])
    percentiles = [1, 50, 51, 99, 100]
    actual = ordered.compute_exact_percentiles(
        histogram_df, ["key"], "value", "n", percentiles
    ).collect()
    assert {row.key: row.total for row in actual} == {
        k: len(v) for k, v in samples.items()
    }
    for row in actual:
        values = sorted(samples[row.key])
        for percentile in percentiles:
            expected = values[-(-percentile * len(values) // 100) - 1]
            assert row[f"p{percentile}"] == expected
            assert row[f"above_p{percentile}"] == sum(
                value > expected for value in values
            )
