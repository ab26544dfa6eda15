"""Tests for the posting-list nearest-neighbour index against brute-force search."""

from collections import defaultdict

import numpy as np
import pytest

from tallyard.llm import queries
from tallyard.llm.common.tables import read_table
from tallyard.llm.neighbours.centroids import CentroidGraph, project_to_unit_sphere
from tallyard.llm.neighbours.search import (
    IndexSettings,
    find_exact_neighbours,
    find_nearest_neighbours,
    recall,
)
from tallyard.runtime import small_table
from tests.llm.support import with_conflicting_columns
from tests.support.compare import assert_rows_equal, rows

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<float>"


def make_embeddings(spark, vectors):
    return small_table(spark, enumerate(vectors.tolist()), EMBEDDINGS_SCHEMA)


def make_clustered_vectors(count, dimensions=16):
    """Generate vectors clustered around 30 centres, with norms that vary severalfold."""
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(30, dimensions))[rng.integers(30, size=count)]
    vectors = (centres + 0.5 * rng.normal(size=centres.shape)) * rng.uniform(
        0.3, 2, (count, 1)
    )
    return vectors.astype(np.float32)


def brute_force_knn(vectors, query_ids, k):
    vectors, neighbours = vectors.astype(float), []
    for query_id in query_ids:
        scores = (vectors * vectors[query_id]).cumsum(axis=1)[:, -1]
        top_ids = [int(n) for n in np.argsort(-scores, kind="stable") if n != query_id][
            :k
        ]
        neighbours += [
            (query_id, rank, n, float(scores[n])) for rank, n in enumerate(top_ids, 1)
        ]
    return neighbours


def test_blocked_scan_is_exact_with_ties_and_heavily_duplicated_vector(spark):
    vectors = make_clustered_vectors(300)
    vectors[::3] = 3 * vectors[0]
    df = make_embeddings(spark, vectors)
    result_df = find_exact_neighbours(
        df, df.filter("vec_id % 4 = 0"), k=5, block_rows=32
    )
    assert rows(result_df) == brute_force_knn(vectors, range(0, 300, 4), 5)


def test_recall_on_unnormalised_vectors_exceeding_tuning_sample(spark):
    vectors = make_clustered_vectors(4_000)
    df = make_embeddings(spark, vectors)
    settings = IndexSettings(sample_rows=1_500, tuning_queries=100, block_rows=128)
    actual = rows(
        find_nearest_neighbours(df, df.filter("vec_id % 10 = 0"), 10, settings)
    )
    exact = {
        (q, v): score
        for q, _, v, score in brute_force_knn(vectors, range(0, 4_000, 10), 10)
    }
    assert sum(exact.get((q, v)) == score for q, _, v, score in actual) >= 0.9 * len(
        exact
    )
    scores_by_query = defaultdict(list)
    for query_id, rank, _, score in actual:
        scores_by_query[query_id].append(score)
        assert rank == len(scores_by_query[query_id])
    assert all(
        len(s) == 10 and s == sorted(s, reverse=True) for s in scores_by_query.values()
    )


def test_recall_on_sample_embeddings(spark, sample_dir):
    df = read_table(spark, sample_dir, "embeddings")
    exact_df = find_exact_neighbours(df, df.filter("vec_id % 20 = 0"), 20)
    approx_df = queries.embedding_neighbours(spark, sample_dir)
    assert approx_df.count() == exact_df.count() and recall(approx_df, exact_df) >= 0.9


def test_posting_lists_are_balanced_and_graph_finds_nearest_centroid():
    points = project_to_unit_sphere(make_clustered_vectors(6_000), None)
    graph = CentroidGraph.fit(points, 150)
    list_ids, is_assigned = graph.homes(points, replicas=4, ratio=1.1)
    assert (list_ids[:, 0] == (points @ graph.centroids.T).argmax(axis=1)).mean() > 0.98
    sizes = np.bincount(list_ids[is_assigned])
    replicas = is_assigned.sum(axis=1)
    assert (
        sizes.max() < 4 * sizes.mean()
        and replicas.min() == 1
        and 1 < replicas.max() <= 4
    )


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
    ]
    valid = [(0, [1.0, 0.0]), (1, [2.0]), (1, [2.0]), (1, [9.0])]
    valid += [(2, [2.0, 5.0]), (3, [-1.0, 1.0])]
    records = [*valid, (None, [1.0, 1.0]), *enumerate(invalid, 10)]
    df = with_conflicting_columns(
        small_table(spark, records, EMBEDDINGS_SCHEMA), "vector", "list", "score"
    )
    result_df = find_nearest_neighbours(df, df.filter("vec_id = 0 OR vec_id >= 10"), 20)
    assert_rows_equal(result_df, [(0, 1, 1, 2.0), (0, 2, 2, 2.0), (0, 3, 3, -1.0)])


@pytest.mark.parametrize("count, asked", [(0, "true"), (1, "true"), (5, "false")])
def test_returns_no_rows_without_queries_or_candidates(spark, count, asked):
    df = make_embeddings(spark, make_clustered_vectors(count))
    result_df = find_nearest_neighbours(df, df.filter(asked), 3)
    assert result_df.collect() == [] and result_df.columns == [
        "query_id",
        "rank",
        "vec_id",
        "score",
    ]


def test_breaks_ties_by_smallest_id(spark):
    df = make_embeddings(spark, np.ones((200, 4)))
    result_df = find_nearest_neighbours(df, df.filter("vec_id IN (1, 199)"), 2)
    assert rows(result_df, "query_id", "vec_id") == [(1, 0), (1, 2), (199, 0), (199, 1)]
