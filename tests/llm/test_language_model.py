"""Test the sharded automaton against a recursive reference implementation of the model."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hitmeter.llm import jobs, partitioning, varints
from hitmeter.llm.backoff_automaton import Smoothing
from hitmeter.llm.language_model import Corpus, score_texts
from tests.llm.support import DOCUMENTS_SCHEMA, get_fold, generate_text, read_table_rows
from tests.support import to_multiset

END_TOKEN = None


class ReferenceModel:
    def __init__(self, texts, order, smoothing=Smoothing()):
        self.order, self.smoothing = order, smoothing
        ngrams = (ngram for text in texts for ngram in self.grams(text))
        self.counts = Counter(
            ngram[start:] for ngram in ngrams for start in range(len(ngram))
        )
        self.words = {
            ngram[0]: count for ngram, count in self.counts.items() if len(ngram) == 1
        }
        self.total = sum(self.words.values())

    def grams(self, text):
        tokens = (END_TOKEN, *(text or "").encode().lower().split(), END_TOKEN)
        return [
            tokens[max(0, end - self.order) : end] for end in range(2, len(tokens) + 1)
        ]

    def probability(self, ngram):
        unknown_prob = self.smoothing.unknown
        count = self.counts[ngram]
        if len(ngram) == 1:
            return (1 - unknown_prob) * count / self.total if count else unknown_prob
        context_count = self.counts[ngram[:-1]]
        weight = self.smoothing.trust / (context_count + self.smoothing.prior)
        return weight * count + (1 - weight * context_count) * self.probability(
            ngram[1:]
        )

    def figures(self, text):
        ngrams = self.grams(text)
        counts = [self.counts[ngram[-1:]] for ngram in ngrams]
        base_score = sum(
            math.log10((n + 1) / (self.total + len(self.words) + 1)) for n in counts
        )
        score = sum(math.log10(self.probability(ngram)) for ngram in ngrams)
        return len(ngrams), sum(map(bool, counts)), self.total, base_score, score


def assert_scores(scored_df, rows, model):
    expected = [
        (doc_id or -1, flag, *model.figures(text)) for doc_id, flag, text in rows
    ]
    actual = [(row[0] or -1, *row[1:]) for row in scored_df.collect()]
    np.testing.assert_allclose(sorted(actual), sorted(expected), rtol=1e-10)


@settings(max_examples=200)
@given(st.lists(st.lists(st.integers(0, 2**64 - 1), min_size=1).map(sorted)))
def test_varints_round_trip_regardless_of_row_order(groups):
    sizes = np.array(list(map(len, groups)), int)
    values = np.array(sum(groups, []), np.uint64)
    assert varints.unpack(varints.pack(values, sizes)).tolist() == values.tolist()
    reversed_rows = varints.pack_deltas(values, sizes)[::-1]
    assert varints.unpack_deltas(reversed_rows, sizes[::-1]).tolist() == sum(
        groups[::-1], []
    )


@pytest.mark.parametrize(
    "history",
    [(END_TOKEN,), (END_TOKEN, b"a"), (b"a", b"b"), (b"?", b"a"), (b"a", b"?")],
)
def test_reference_probabilities_sum_to_one_for_any_history(history):
    model = ReferenceModel(["a b a b c", "", "a c"], order=3)
    assert sum(
        model.probability((*history, w)) for w in [*model.words, b"?"]
    ) == pytest.approx(1)


@pytest.mark.parametrize("order", [1, 2, 4])
def test_scores_match_reference_with_multiple_blocks_and_edge_cases(spark, order):
    rng = random.Random(order)
    texts = [" ".join(rng.choices("aAbcÉé", k=rng.randrange(40))) for _ in range(80)]
    texts += [
        None,
        "",
        "a\xa0b\x0bc\0 " + "long" * 999,
        generate_text(1, 3_000),
        "a a " * 500,
        "unseen",
    ]
    rows = [(n, n % 4 != 1, text) for n, text in enumerate(texts)]
    rows += [rows[2], (None, False, "a b")]
    df = spark.createDataFrame([row[::2] for row in rows], DOCUMENTS_SCHEMA)
    name_collision_df = df.selectExpr("*", "'x' AS block", "'y' AS score")
    scored_df = score_texts(
        name_collision_df, F.col("doc_id") % 4 != 1, order, block_tokens=700
    )
    assert_scores(
        scored_df,
        rows,
        ReferenceModel([text for _, is_train, text in rows if is_train], order),
    )


def test_heavily_duplicated_rows_do_not_skew_blocks(spark, monkeypatch):
    monkeypatch.setattr(partitioning, "REPEATS_PER_RUN", 64)
    rows = [(n, n % 4 != 1, generate_text(n, 9)) for n in range(300)]
    rows += [rows[0]] * 640 + [(None, False, generate_text(1, 9))] * 260
    df = spark.createDataFrame(rows, "doc_id BIGINT, trains BOOLEAN, text STRING")
    corpus = Corpus.in_blocks(df, block_tokens=1_000)
    sizes = to_multiset(corpus.rows, "block")
    assert (
        sizes.total() == len(rows)
        and max(sizes.values()) < 1.5 * len(rows) / corpus.blocks
    )
    scored_df = score_texts(df, F.col("trains"), block_tokens=1_000)
    assert_scores(
        scored_df,
        rows,
        ReferenceModel([text for _, is_train, text in rows if is_train], 3),
    )


def test_job_matches_reference_and_beats_unigram_baseline_on_held_out_text(
    spark, small_dir
):
    documents = read_table_rows(small_dir, "documents")
    rows = [
        (row["doc_id"], get_fold(row["doc_id"], 7) == 2, row["text"])
        for row in documents
    ]
    scored_df = jobs.language_model_scores(spark, small_dir)
    assert_scores(
        scored_df,
        rows,
        ReferenceModel([text for _, held_out, text in rows if not held_out], 3),
    )
    score, base_score = (
        scored_df.filter("held_out").groupBy().sum("score", "base_score").first()
    )
    assert score > base_score


@pytest.mark.parametrize(
    "rows", [[(1, False, "a b")], []], ids=["no training", "no rows"]
)
def test_scores_match_reference_with_empty_training_set(spark, rows):
    df = spark.createDataFrame([row[::2] for row in rows], DOCUMENTS_SCHEMA)
    assert_scores(score_texts(df, F.lit(False)), rows, ReferenceModel([], 3))
