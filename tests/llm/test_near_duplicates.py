"""Test alignment, MinHash sketches and duplicate clustering against brute-force references."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from hitmeter.llm import alignment
from hitmeter.llm.alignment import banded_edit_distance, is_similar
from hitmeter.llm.near_duplicates import NearDuplicates
from hitmeter.llm.order_minhash import OrderMinHash
from tests.llm.support import DOCUMENTS_SCHEMA, generate_words, generate_text
from tests.support import to_multiset


def edit_distance(left, right):
    prev_row = list(range(len(right) + 1))
    for i, left_token in enumerate(left, 1):
        row = [i]
        for j, right_token in enumerate(right):
            row.append(
                min(
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                    prev_row[j] + (left_token != right_token),
                )
            )
        prev_row = row
    return prev_row[-1]


def get_shingles(text):
    words = (text or "").lower().split()
    return [tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))]


def apply_random_edits(rng, words, num_edits):
    words = list(words)
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = generate_words(
            rng, rng.randint(0, 1)
        )
    return words


def signature_similarity(left, right):
    left_sig, right_sig = (
        OrderMinHash(sketches=1_000).buckets(pa.array([left, right])).to_pylist()
    )
    return np.mean(np.equal(left_sig, right_sig))


@pytest.mark.parametrize("strip", [1, 3, 128])
def test_banded_edit_distance_is_exact_within_budget(monkeypatch, strip):
    monkeypatch.setattr(alignment, "MIN_STRIP", strip)
    rng = random.Random(strip)
    for _ in range(1_500):
        left, right = (rng.choices("abc", k=rng.randrange(25)) for _ in range(2))
        budget = rng.randrange(20)
        distance = edit_distance(left, right)
        assert min(banded_edit_distance(left, right, budget), budget + 1) == min(
            distance, budget + 1
        )
        assert is_similar(left, right, 0.6) == (
            5 * distance <= 2 * max(len(left), len(right))
        )


def test_sketches_are_sensitive_to_content_order_and_repetition():
    first = generate_text(1, 300)
    second = generate_text(2, 300)
    assert signature_similarity(first, first.upper().replace(" ", "\n ")) == 1
    assert signature_similarity(first, second) == 0
    # All three sampled shingles fall in a given half with probability 1/8, or 1/4 for either half.
    assert signature_similarity(
        f"{first} {second}", f"{second} {first}"
    ) == pytest.approx(1 / 4, abs=0.05)
    assert signature_similarity(f"{first} {second}", first) == pytest.approx(
        1 / 8, abs=0.04
    )
    assert signature_similarity(f"{first} {first}", first) == pytest.approx(
        1 / 8, abs=0.04
    )


def test_clusters_match_connected_components_of_similar_pairs(spark):
    rng = random.Random(3)
    shared_prefix, base, texts = generate_words(rng, 80), generate_words(rng, 100), []
    # Documents with a shared prefix, some of which form near-duplicate pairs.
    for _ in range(40):
        document = shared_prefix + generate_words(rng, 40)
        texts += [document, apply_random_edits(rng, document, 3)][: rng.randint(1, 2)]
    # A large group near the similarity threshold, plus transitive chains with dissimilar endpoints.
    texts += [apply_random_edits(rng, base, rng.randint(1, 9)) for _ in range(80)]
    for _ in range(5):
        texts.append(generate_words(rng, 100))
        for _ in range(8):
            texts.append(apply_random_edits(rng, texts[-1], 4))
    rows = [
        (n, " ".join(words)) for n, words in enumerate(rng.sample(texts, len(texts)))
    ]

    labels, shingles = list(range(len(rows))), [get_shingles(text) for _, text in rows]
    for i, j in combinations(range(len(rows)), 2):
        if is_similar(shingles[i], shingles[j], 0.8):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    clusters_df = NearDuplicates(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA), tile_words=600
    ).classes()
    assert 40 < len(set(labels)) < len(rows) - 80
    assert to_multiset(clusters_df) == Counter(
        (n, label, n == label) for n, label in enumerate(labels)
    )


def test_deduplication_keeps_one_row_per_cluster_for_edge_cases(
    spark, too_large_to_broadcast
):
    long_doc = generate_words(random.Random(4), 30_000)
    duplicate_text = generate_text(5, 50)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "Two words"),
        (5, "two  WORDS"),
        (6, "two others"),
    ]
    rows += [
        (7, " ".join(long_doc)),
        (8, " ".join(long_doc[:20_000] + long_doc[:10_000])),
    ]
    rows += [
        (9, " ".join(long_doc[3_000:])),
        (None, "no id"),
        (None, duplicate_text),
        (6, "other text"),
    ]
    rows += [(10, duplicate_text), *((n, duplicate_text) for n in range(10, 1_000))]
    df = spark.createDataFrame(rows, DOCUMENTS_SCHEMA).selectExpr(
        "*", "0 AS digest", "1 AS row"
    )
    near_duplicates = NearDuplicates(df)
    canonical_ids = {2: 1, 3: 1, 5: 4, 9: 7}
    assert to_multiset(near_duplicates.classes(), "doc_id", "class_id") == Counter(
        (n, 10 if text == duplicate_text else canonical_ids.get(n, n))
        for n, text in rows
    )
    deduplicated_df = near_duplicates.deduplicated()
    assert deduplicated_df.columns == df.columns
    assert to_multiset(deduplicated_df, "doc_id") == Counter(
        (n,) for n in (1, 4, 6, 6, 7, 8, 10, None)
    )
