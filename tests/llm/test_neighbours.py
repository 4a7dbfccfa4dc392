"""Test nearest-neighbour search against brute force."""

import numpy as np
import pytest

from clickmill.llm.centroid_graph import build_graph
from clickmill.llm.neighbours import IndexOptions, build_index, search, tune_ratio
from tests.support import frame, collect_sorted_rows

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<float>, score string, lists string"


def table(spark, rows):
    return frame(
        spark,
        EMBEDDINGS_SCHEMA,
        [(vec_id, vector, "own", "own") for vec_id, vector in rows],
    ).repartition(3)


def brute_force_neighbours(vectors, query_ids, k):
    neighbours = []
    for query_id in query_ids:
        scores = np.cumsum(
            vectors.astype(float) * vectors[query_id].astype(float), axis=1
        )[:, -1]
        nearest_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable").tolist()
            if vec_id != query_id
        ][:k]
        neighbours += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(nearest_ids, 1)
        ]
    return neighbours


def clustered(n_rows, seed=0):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(30, 16))
    return (
        centres[rng.integers(30, size=n_rows)] + 0.4 * rng.normal(size=(n_rows, 16))
    ).astype(np.float32)


def uneven_lengths(n_rows):
    rng = np.random.default_rng(1)
    return (rng.normal(size=(n_rows, 32)) * rng.lognormal(0, 0.5, (n_rows, 1))).astype(
        np.float32
    )


@pytest.mark.parametrize(
    "make, most_scanned", [(clustered, 0.3), (uneven_lengths, 0.8)]
)
def test_recall_stays_high_with_posting_list_pruning(spark, make, most_scanned):
    vectors = make(4000)
    embeddings_df = table(spark, enumerate(vectors.tolist()))
    index = build_index(
        embeddings_df, IndexOptions(sample_rows=3000, list_rows=24, cell_rows=2000)
    )
    queries_df = embeddings_df.filter("vec_id % 10 = 0")
    ratio, _ = tune_ratio(index, queries_df, 10, n_queries=64)
    actual = collect_sorted_rows(search(index, queries_df, 10, ratio))
    expected = brute_force_neighbours(vectors, range(0, 4000, 10), 10)
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert len(
        {(row[0], *row[2:]) for row in actual}
        & {(row[0], *row[2:]) for row in expected}
    ) >= 0.93 * len(expected)

    list_sizes = np.diff(index.router.bounds)
    assert index.router.n_own.sum() == 4000 < list_sizes.sum()
    assert (
        index.router.select(queries_df.toArrow()["embedding"], 10, ratio) @ list_sizes
    ).mean() < most_scanned * list_sizes.sum()


def test_duplicate_vectors_span_cells_and_ties_break_by_smallest_id(
    spark, nothing_is_small
):
    vectors = clustered(600)
    vectors[::3] = 3 * vectors[0]
    embeddings_df = table(spark, enumerate(vectors.tolist()))
    index = build_index(embeddings_df, IndexOptions(cell_rows=50))
    assert collect_sorted_rows(
        search(index, embeddings_df.filter("vec_id % 5 = 0"), 7, np.inf)
    ) == brute_force_neighbours(vectors, range(0, 600, 5), 7)


def test_search_finds_heavily_duplicated_vector_among_random_vectors(spark):
    vectors = np.random.default_rng(2).normal(size=(6000, 64))
    vectors = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(
        np.float32
    )
    vectors[::3] = vectors[0]
    closest_ids = np.argsort(-(vectors @ vectors[0]), kind="stable")[2000:2020].tolist()
    expected_query_ids = {
        query_id
        for query_id, _, vec_id, _ in brute_force_neighbours(vectors, closest_ids, 20)
        if vec_id == 0
    }
    embeddings_df = table(spark, enumerate(vectors.tolist()))
    result_df = search(
        build_index(embeddings_df),
        embeddings_df.filter(embeddings_df.vec_id.isin(closest_ids)),
        20,
        ratio=1.0,
    )
    assert (
        len(expected_query_ids) > 5
        and {
            query_id
            for (query_id,) in collect_sorted_rows(
                result_df.filter("vec_id = 0"), "query_id"
            )
        }
        >= expected_query_ids
    )


def test_ignores_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
        [-float("inf"), 1.0],
    ]
    valid_vector_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [-2.0]),
        (3, [0.5, 4.0]),
        (3, [0.25, 8.0]),
        (None, [9.0, 9.0]),
    ]
    embeddings_df = table(spark, [*enumerate(invalid_vectors, 10), *valid_vector_rows])
    expected = [
        (1, 1, 3, 0.5),
        (1, 2, 2, -2.0),
        (2, 1, 3, -0.5),
        (2, 2, 1, -2.0),
        (3, 1, 1, 0.5),
        (3, 2, 2, -0.5),
    ]
    assert (
        collect_sorted_rows(search(build_index(embeddings_df), embeddings_df, 20))
        == expected
    )


@pytest.mark.parametrize(
    "rows, queried",
    [([], "true"), ([(0, [1.0])], "true"), ([(1, [1.0]), (2, [2.0])], "false")],
)
def test_returns_empty_result_without_candidates_or_queries(spark, rows, queried):
    result_df = search(
        build_index(table(spark, rows)), table(spark, rows).filter(queried), 5
    )
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert result_df.collect() == []


def test_graph_finds_nearest_centroid_and_clusters_are_balanced():
    points = clustered(6000)
    graph = build_graph(points, 300)
    nearest_centroids = np.linalg.norm(
        points[:, None] - graph.centroids, axis=2
    ).argmin(axis=1)
    assert (
        graph.nearest(points[:1000], 16)[0][:, 0] == nearest_centroids[:1000]
    ).mean() > 0.97
    assert np.bincount(nearest_centroids).max() <= 3 * 6000 / 300
