"""Test exact and approximate vector search against a brute-force reference."""

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from hitmeter.llm import exact_search, jobs, jobs_sql, vectors
from hitmeter.llm.exact_search import exact_top_k, compute_segment_statistics
from hitmeter.llm.permutation_index import InvertedFiles, PermutationIndex, recall
from tests.llm.support import VECTORS_SCHEMA, run_sql, read_table_rows
from tests.support import write_parquet

EDGE_CASE_ROWS = [
    (0, [1.0, 0.0]),
    (1, [2.0, 5.0]),
    (1, [2.0, 5.0]),
    (2, [2.0]),
    (3, [0.0, 0.0]),
    (4, [-1.0, 0.0, 7.0]),
    (5, [math.nan, 1.0]),
    (6, [math.inf, 1.0]),
    (100, None),
    (200, [9.0, None]),
    (None, [9.0, 9.0]),
]


def brute_force_search(rows, query_ids, k, metric="inner_product"):
    matrix = np.array([vector for _, vector in rows])
    ids = [vec_id for vec_id, _ in rows]
    for query_id in query_ids:
        query = matrix[ids.index(query_id)]
        scores = (
            matrix @ query
            if metric == "inner_product"
            else -((matrix - query) ** 2).sum(1)
        )
        candidates = sorted(pair for pair in zip(-scores, ids) if pair[1] != query_id)
        for rank, (neg_score, vec_id) in enumerate(candidates[:k], 1):
            yield query_id, rank, vec_id, -neg_score


def collect_sorted(df):
    return sorted(map(tuple, df.collect()))


@pytest.fixture
def odd_dir(tmp_path):
    rows = [(*row, "clash", 0) for row in EDGE_CASE_ROWS]
    write_parquet(
        tmp_path / "embeddings.parquet",
        f"{VECTORS_SCHEMA}, vector STRING, tile INT",
        rows,
    )
    return str(tmp_path)


def test_finer_segments_give_tighter_distance_lower_bounds():
    points = np.random.default_rng(1).normal(size=(50, 30))
    distances = [
        np.linalg.norm(level - level[0], axis=1)
        for level in (
            *(compute_segment_statistics(points, length) for length in (16, 4, 2)),
            points,
        )
    ]
    assert (np.diff(distances, axis=0) > -1e-12).all()


def test_coarse_levels_prune_candidates_for_smooth_series(monkeypatch):
    random_walks = np.random.default_rng(2).normal(size=(2_000, 64)).cumsum(axis=1)
    table = pa.table({"vec_id": range(len(random_walks)), "vector": list(random_walks)})
    block = exact_search._VectorBlock(table, 64, np.float64, (16, 4, 2))
    candidate_counts = []

    def products_spy(matrix, candidate_indices, vector):
        candidate_counts.append(len(candidate_indices))
        return matrix[candidate_indices] @ vector

    monkeypatch.setattr(exact_search, "_products", products_spy)
    exact_search._search_top_k(block, 0, block, 5, "euclidean")
    assert candidate_counts[0] == 1_999
    assert all(finer < coarser / 5 for coarser, finer in pairwise(candidate_counts))


@pytest.mark.parametrize("metric", ["inner_product", "euclidean"])
def test_exact_search_matches_brute_force_across_blocks_and_ties(
    spark, monkeypatch, metric
):
    monkeypatch.setattr(vectors, "MAX_BLOCK_COMPONENTS", 64 * 40)
    rows = list(enumerate(np.random.default_rng(3).integers(-1, 2, (200, 7)).tolist()))
    df = spark.createDataFrame(rows, "vec_id BIGINT, embedding ARRAY<INT>")
    neighbours_df = exact_top_k(df.filter("vec_id % 3 = 0"), df, 4, metric)
    assert collect_sorted(neighbours_df) == list(
        brute_force_search(rows, range(0, 200, 3), 4, metric)
    )


def test_exact_job_matches_reference_sql(spark, medium_dir):
    expected = run_sql(medium_dir, jobs_sql.EXACT_NEIGHBOURS)
    assert (
        expected
        and collect_sorted(jobs.exact_neighbours(spark, medium_dir)) == expected
    )


def test_exact_search_handles_edge_case_rows(spark, odd_dir):
    scale = 1024**2
    expected = [
        (0, 1, 1, 2 * scale),
        (0, 2, 2, 2 * scale),
        (0, 3, 3, 0),
        (0, 4, 4, -scale),
    ]
    assert collect_sorted(jobs.exact_neighbours(spark, odd_dir)) == expected


def test_int64_score_overflow_raises(spark):
    df = spark.createDataFrame(
        [(0, [2**40]), (1, [2**40])], "vec_id INT, embedding ARRAY<LONG>"
    )
    with pytest.raises(Exception, match="may not fit in 64 bits"):
        exact_top_k(df, df, 1).collect()


def test_inverted_files_compute_footrule_distance():
    permutations = np.random.default_rng(4).random((30, 12)).argsort(axis=1)
    ranks = np.minimum(permutations.argsort(axis=1), 5)
    distances = InvertedFiles(permutations[:, :5].astype(np.int16), 12).footrule(
        permutations[0, :5]
    )
    assert distances.tolist() == np.abs(ranks - ranks[0]).sum(axis=1).tolist()


def test_approximate_job_has_exact_scores_and_high_recall(spark, large_dir):
    rows = [
        (row["vec_id"], row["embedding"])
        for row in read_table_rows(large_dir, "embeddings")
    ]
    expected = list(
        brute_force_search(rows, sorted(n for n, _ in rows if n % 20 == 0), 20)
    )
    actual = collect_sorted(jobs.approximate_neighbours(spark, large_dir))
    embeddings = dict(rows)
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [
            np.dot(embeddings[query_id], embeddings[vec_id])
            for query_id, _, vec_id, _ in actual
        ],
        abs=1e-12,
    )
    assert len(
        {row[::2] for row in actual} & {row[::2] for row in expected}
    ) >= 0.9 * len(expected)


@pytest.mark.parametrize(("norm_spread", "jitter"), [(0.5, 0), (0, 0.02)])
def test_recall_stays_high_with_many_near_duplicates(spark, norm_spread, jitter):
    rng = np.random.default_rng(5)
    points = rng.normal(size=(3_000, 32))
    points[::3] = points[0] + jitter * points[::3]
    points *= (
        rng.lognormal(0, norm_spread, (3_000, 1))
        / np.linalg.norm(points, axis=1)[:, None]
    )
    df = spark.createDataFrame(list(enumerate(points.tolist())), VECTORS_SCHEMA)
    queries_df = df.filter("vec_id % 20 = 0")
    neighbours_df = PermutationIndex.build(df).search(queries_df, 20)
    assert 0.9 <= recall(neighbours_df, exact_top_k(queries_df, df, 20)) <= 1


def test_approximate_search_handles_edge_case_rows(spark, odd_dir):
    expected = [(0, 1, 1, 2.0), (0, 2, 2, 2.0), (0, 3, 4, -1.0)]
    assert collect_sorted(jobs.approximate_neighbours(spark, odd_dir)) == expected


@pytest.mark.parametrize("job", [jobs.exact_neighbours, jobs.approximate_neighbours])
def test_empty_input_returns_no_neighbours(spark, tmp_path, job):
    write_parquet(tmp_path / "embeddings.parquet", VECTORS_SCHEMA, [])
    assert collect_sorted(job(spark, str(tmp_path))) == []
