import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from sitebook.llm import jobs, neighbours
from sitebook.llm.centroid_graph import CentroidGraph, balanced_centroids, unit
from tests.llm.corpus import read_sample_rows
from tests.support import assert_same_rows, get_sample_dir


def compute_recall(
    result_df, vectors: np.ndarray, query_ids: range, k: int = 20
) -> float:
    """Return recall@k against brute-force search, also asserting ranks, scores and ordering.

    A vector's ID is its row index in ``vectors``.
    """
    rows_by_query, hits = defaultdict(list), 0
    for row in sorted(result_df.collect()):
        rows_by_query[row.query_id].append(row)
    assert list(rows_by_query) == list(query_ids)
    for query_id, rows in rows_by_query.items():
        scores = (vectors * vectors[query_id]).cumsum(axis=1)[:, -1]
        scores[query_id] = -np.inf
        neighbour_ids = [row.vec_id for row in rows]
        assert [row.rank for row in rows] == list(range(1, k + 1))
        assert [row.score for row in rows] == scores[neighbour_ids].tolist()
        assert neighbour_ids == sorted(
            set(neighbour_ids), key=lambda vec_id: (-scores[vec_id], vec_id)
        )
        hits += len(
            set(neighbour_ids) & set(np.argsort(-scores, kind="stable")[:k].tolist())
        )
    return hits / (k * len(rows_by_query))


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_recall_on_sample_data(spark, scale):
    rows = sorted(read_sample_rows("embeddings", scale), key=lambda row: row["vec_id"])
    vectors = np.array([row["embedding"] for row in rows])
    result_df = jobs.nearest_neighbours(spark, get_sample_dir(scale))
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
    assert compute_recall(result_df, vectors, range(0, len(rows), 20)) >= 0.9


def test_recall_with_clusters_unequal_norms_and_heavily_duplicated_vector(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(30, 12))[rng.integers(30, size=3000)]
    vectors = (vectors + 0.3 * rng.normal(size=vectors.shape)) * rng.uniform(
        0.3, 3, (3000, 1)
    )
    vectors[::3] = vectors[0]
    embeddings_df = spark.createDataFrame(
        pa.table({"vec_id": range(3000), "embedding": list(vectors)})
    )
    index = neighbours.build_index(embeddings_df)
    assert index.postings.filter("is_nearest").count() == 3000 < index.postings.count()
    result_df = neighbours.search(
        index, embeddings_df.filter("vec_id % 10 = 0"), block_values=64 * 12
    )
    assert compute_recall(result_df, vectors, range(0, 3000, 10)) >= 0.9


def test_search_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(
    spark,
):
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [0.0, 2.0]),
        (2, [0.0, 2.0]),
        (3, [0.0, 2.0]),
        (4, [-1.0, -1.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    rows = valid_rows + list(enumerate(invalid_vectors, 10)) + [(None, [1.0, 1.0])]
    embeddings_df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    embeddings_df = embeddings_df.withColumn("list", embeddings_df.vec_id)
    result_df = neighbours.search(
        neighbours.build_index(embeddings_df),
        embeddings_df.filter("vec_id NOT IN (3, 4)"),
    )
    expected = [(1, 1, 2, 0.0), (1, 2, 3, 0.0), (1, 3, 4, -1.0)]
    expected += [(2, 1, 3, 4.0), (2, 2, 1, 0.0), (2, 3, 4, -2.0)]
    assert_same_rows(result_df, expected)


def test_clusters_are_balanced_and_graph_search_finds_nearest_centroid():
    rng = np.random.default_rng(2)
    points = unit(
        rng.normal(size=(8000, 8)) + np.where(np.arange(8000) < 6000, 3, 0)[:, None]
    )
    graph = CentroidGraph(balanced_centroids(points, 200))
    nearest_centroids = (points @ graph.centroids.T).argmax(axis=1)
    assert np.bincount(nearest_centroids).max() <= 2 * 8000 / 200
    assert (graph.search(points).centroid == nearest_centroids).mean() >= 0.99
    candidates = graph.search(points[:500], ratio=1.5)
    assert 500 < len(candidates.point) < 500 * 20
    assert (candidates.distance <= 1.5 * candidates.nth_distance(1)).all()
