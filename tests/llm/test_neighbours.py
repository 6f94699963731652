import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from metricframes.llm import jobs, nearest_neighbours
from metricframes.llm.neighbours import LEAF_SIZE, RELAXATION
from metricframes.llm.vp_tree import BatchKnnSearch, VantagePointTree
from tests.llm.corpora import with_clashing_columns

SCHEMA = "vec_id long, embedding array<float>"


def brute_force_neighbours(
    vectors: np.ndarray, query: int, k: int
) -> list[tuple[int, float]]:
    scores = np.cumsum(vectors * vectors[query], axis=1)[:, -1]
    ranked = [n for n in np.argsort(-scores, kind="stable").tolist() if n != query]
    return [(n, scores[n]) for n in ranked[:k]]


def search(
    vectors: np.ndarray, n_queries: int, k: int, relaxation: float, leaf_size: int
):
    ids = np.arange(len(vectors))
    tree = VantagePointTree.build(ids, vectors, leaf_size)
    return BatchKnnSearch(tree, ids[:n_queries], vectors[:n_queries], k, relaxation)


@settings(deadline=None, max_examples=60)
@given(st.integers(1, 120), st.integers(1, 5), st.integers(1, 9), st.integers(1, 7))
def test_relaxation_of_one_is_exact_with_varying_norms_and_ties(
    n, n_dims, leaf_size, k
):
    vectors = np.random.default_rng(n).choice([-3.0, -0.1, 0.7, 1.0, 40.0], (n, n_dims))
    result = search(vectors, n, k, 1.0, leaf_size)
    for query in range(n):
        expected = brute_force_neighbours(vectors, query, k)
        assert (
            list(zip(result.ids[query], result.scores[query]))[: len(expected)]
            == expected
        )


def test_higher_relaxation_prunes_more_and_default_keeps_high_recall():
    vectors = np.random.default_rng(0).normal(size=(5_000, 6))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    exact, default, aggressive = (
        search(vectors, 200, 20, factor, 16) for factor in (1, RELAXATION, 10)
    )
    assert (
        aggressive.n_compared < default.n_compared < exact.n_compared < 200 * 5_000 / 2
    )
    assert np.mean([np.isin(a, b) for a, b in zip(exact.ids, default.ids)]) >= 0.9


@pytest.mark.parametrize(("n_long", "stretch"), [(1, 2), (1, 3), (5, 10)])
def test_large_norm_outliers_do_not_reduce_recall_at_default_relaxation(
    n_long, stretch
):
    vectors = np.random.default_rng(0).normal(size=(4_000, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[-n_long:] *= stretch
    expected = [
        [n for n, _ in brute_force_neighbours(vectors, query, 20)]
        for query in range(50)
    ]
    assert search(vectors, 50, 20, RELAXATION, LEAF_SIZE).ids.tolist() == expected


def test_job_recall_is_at_least_90_percent(spark, large_dir):
    embedding_rows = (
        jobs.read_corpus(spark, large_dir, "embeddings").orderBy("vec_id").collect()
    )
    vectors = np.array([row.embedding for row in embedding_rows])
    expected = {
        (query, *hit)
        for query in range(0, len(vectors), 20)
        for hit in brute_force_neighbours(vectors, query, 20)
    }
    rows = jobs.neighbour_search(spark, large_dir).collect()
    assert len(rows) == len(expected)
    assert (
        np.mean([(row.query_id, row.vec_id, row.score) in expected for row in rows])
        >= 0.9
    )


def test_search_across_shards_and_blocks_matches_brute_force(spark):
    vectors = (
        np.random.default_rng(1).normal(size=(600, 4)).astype(np.float32).astype(float)
    )
    vectors[::3] = 3 * vectors[0].round()
    df = spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA)
    result = nearest_neighbours(df, df.where("vec_id < 50"), 5, 1.0, 8, 400, 60)
    assert sorted(map(tuple, result.collect())) == [
        (query, rank, *hit)
        for query in range(50)
        for rank, hit in enumerate(brute_force_neighbours(vectors, query, 5), start=1)
    ]


def test_excludes_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    valid_rows = [
        (10, [1.0, 2.0]),
        (11, [-1.0, 0.0]),
        (11, [-1.0, 0.0]),
        (12, [1.0, 1.0, 1.0]),
    ]
    rows = [*enumerate(invalid_vectors), (None, [5.0, 5.0]), *valid_rows]
    df = with_clashing_columns(spark.createDataFrame(rows, SCHEMA))
    result = sorted(map(tuple, nearest_neighbours(df, df).collect()))
    assert result == [(10, 1, 11, -1.0), (11, 1, 10, -1.0)]


def test_empty_input_returns_no_rows_and_invalid_relaxation_raises(spark):
    df = spark.createDataFrame([(1, [1.0])], SCHEMA)
    empty_df = spark.createDataFrame([], SCHEMA)
    assert nearest_neighbours(df, empty_df).collect() == []
    assert nearest_neighbours(empty_df, df).collect() == []
    with pytest.raises(ValueError, match="at least 1"):
        nearest_neighbours(df, df, relaxation=0.5)
