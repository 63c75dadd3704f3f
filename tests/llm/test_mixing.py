"""Test that source mixing meets its targets and is unbiased and deterministic."""

import random
from collections import Counter, defaultdict

import pytest

from hitmeter.llm import jobs, mixing
from hitmeter.llm.mixing import SourceMixer
from tests.llm.support import read_table_rows
from tests.support import to_multiset

SCHEMA = "doc_id BIGINT, source STRING, text STRING"


def compute_expected_targets(sizes):
    """Return weighted targets, capping each at 3x its source size and redistributing the excess."""
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (5, 2, 1)[i % 3] for i, name in enumerate(names)}
    targets = {}
    while weights:
        scale = (sum(sizes.values()) - sum(targets.values())) / sum(weights.values())
        over_cap = [
            name for name, weight in weights.items() if weight * scale > 3 * sizes[name]
        ]
        for name in over_cap or list(weights):
            targets[name] = min(weights.pop(name) * scale, 3 * sizes[name])
    return targets


def assert_meets_targets(plan, rows):
    sizes = Counter()
    sampled = Counter()
    max_doc_size = Counter()
    for _, source, text in rows:
        word_count = len((text or "").encode().split())
        sizes[source] += word_count
        max_doc_size[source] = max(max_doc_size[source], word_count)
    targets = compute_expected_targets(sizes)
    assert Counter(row.doc_id for row in plan) == Counter(row[0] for row in rows)
    for row in plan:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert abs(row.copies - row.target / max(1, row.source_size)) < 1
        assert row.taken == row.copies * row.size <= 3 * row.size
        sampled[row.source] += row.taken
    assert all(
        abs(sampled[name] - targets[name]) <= max_doc_size[name] / 2 + 0.1
        for name in targets
    )


def test_job_meets_source_targets(spark, medium_dir):
    plan_df = jobs.source_mix(spark, medium_dir)
    rows = [
        (r["doc_id"], r["source"], r["text"])
        for r in read_table_rows(medium_dir, "documents")
    ]
    assert_meets_targets(plan_df.collect(), rows)


def test_handles_edge_case_rows_and_capped_sources(spark, too_large_to_broadcast):
    rows = [(n, "b", "one two\tthree\x0bfour\xa0five") for n in range(40)]
    rows += [
        (1, "B", "tiny"),
        (2, "\U0001f600", "a b c"),
        (3, "\uffff", "a b"),
        (4, "", None),
    ]
    rows += [
        (None, None, "no id " * 9),
        (5, None, ""),
        (6, "é", "w " * 99_999),
        *rows[:2],
    ]
    df = spark.createDataFrame(rows, SCHEMA).selectExpr(
        "*", "'x' AS size", "'y' AS copies"
    )
    mixer = SourceMixer(df)
    weights_df = mixer.cyclic_weights(jobs.SOURCE_WEIGHTS)
    plan = mixer.plan(weights_df).collect()
    mixed_df = mixer.mix(weights_df)
    assert_meets_targets(plan, rows)
    assert mixed_df.columns == df.columns
    assert to_multiset(mixed_df, "doc_id", "source") == Counter(
        (row.doc_id, row.source) for row in plan for _ in range(row.copies)
    )


def test_deep_tree_is_exact_unbiased_and_independent_of_partitioning(
    spark, monkeypatch
):
    monkeypatch.setattr(mixing, "FAN_IN", 12)
    rows = [(n, "hot", "w " * (1, 5, 40)[n % 3]) for n in range(6_000)]
    weights_df = spark.createDataFrame(
        [("hot", 1), ("absent", 5)], ["source", "weight"]
    )

    def collect_plan(input_rows):
        return to_multiset(
            SourceMixer(spark.createDataFrame(input_rows, SCHEMA)).plan(
                weights_df, share=0.3
            )
        )

    baseline = collect_plan(rows)
    assert collect_plan(random.Random(1).sample(rows, len(rows))) == baseline
    copies = defaultdict(list)
    for _, size, *_, count in baseline:
        copies[size].append(count)
    assert (
        abs(sum(size * sum(counts) for size, counts in copies.items()) - 0.3 * 92_000)
        <= 20
    )
    assert [sum(counts) / 2_000 for counts in copies.values()] == pytest.approx(
        [0.3] * 3, abs=0.04
    )


@pytest.mark.parametrize("variants", [1, 7])
def test_copy_counts_are_rounded_per_duplicate_row(spark, variants):
    weights_df = spark.createDataFrame([("s", 1)], ["source", "weight"])
    columns = [
        "1L AS doc_id",
        "'s' AS source",
        "'a b c' AS text",
        f"map(0, id % {variants}) AS m",
    ]
    first, second = (
        SourceMixer(spark.range(0, 500, 1, n).selectExpr(*columns)) for n in (1, 5)
    )
    assert to_multiset(first.plan(weights_df, share=0.4), "copies") == {
        (1,): 200,
        (0,): 300,
    }
    mixes = [
        to_multiset(mixer.mix(weights_df, share=0.4).selectExpr("m[0]"))
        for mixer in (first, second)
    ]
    assert mixes[0] == mixes[1]
    assert (mixes[0].total(), len(mixes[0])) == (200, variants)


def test_counts_words_without_building_word_array(spark, monkeypatch, capsys):
    materialize = mixing.materialize
    monkeypatch.setattr(
        mixing, "materialize", lambda df: df.explain() or materialize(df)
    )
    texts = [
        None,
        "",
        " \t\n\v\f\r",
        "\r\v w",
        "w w\n",
        "\x00 é\xa0\x85\x1c $1",
        " ab\t" * 200_000,
    ]
    mixer = SourceMixer(
        spark.createDataFrame([(n, "s", text) for n, text in enumerate(texts)], SCHEMA)
    )
    assert "regexp_extract_all" not in capsys.readouterr().out
    sizes = to_multiset(mixer.plan(mixer.cyclic_weights([1])), "doc_id", "size")
    assert sizes == Counter(enumerate([0, 0, 0, 1, 2, 3, 200_000]))


def test_empty_input_returns_empty_plan(spark):
    mixer = SourceMixer(spark.createDataFrame([], SCHEMA))
    assert mixer.plan(mixer.cyclic_weights([1])).collect() == []
