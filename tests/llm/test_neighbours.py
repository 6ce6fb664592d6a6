"""Test nearest-neighbour search against a brute-force reference."""

import math

import numpy as np
import pyarrow as pa
import pytest

from marginbook.llm import neighbours, queries
from marginbook.llm.multi_index import nearest_cells
from tests.compare import assert_same_rows
from tests.llm.corpus import table, with_conflicting_columns


def reference_neighbours(
    vectors: dict[int, np.ndarray], query_ids, k: int = 10
) -> list[tuple]:
    nearest = []
    for query_id in query_ids:
        candidates = sorted(
            (math.dist(vectors[query_id], vector), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        )
        nearest += [
            (query_id, rank, vec_id, distance)
            for rank, (distance, vec_id) in enumerate(candidates[:k], 1)
        ]
    return nearest


def random_vectors(count: int, dimensions: int) -> dict[int, list[float]]:
    return dict(
        enumerate(
            np.random.default_rng(8)
            .normal(size=(count, dimensions))
            .astype(np.float32)
            .tolist()
        )
    )


def test_nearest_cells_yields_all_cells_ordered_by_summed_distance():
    first_distances = np.array([4.0, 0.5, 2.0, 2.0])
    second_distances = np.array([1.0, 0.0, 7.0])
    cells = list(nearest_cells(first_distances, second_distances))
    assert sorted(cells) == list(range(12))
    assert (
        np.diff((first_distances[:, None] + second_distances).ravel()[cells]) >= 0
    ).all()


def test_recall_on_random_vectors_with_many_duplicates(spark, corpus):
    vectors = random_vectors(6_000, 32)
    vectors |= dict.fromkeys(range(1, 6_000, 3), vectors[100])
    actual = sorted(
        queries.nearest_neighbours(
            spark, corpus(embeddings=list(vectors.items()))
        ).collect()
    )
    exact = reference_neighbours(vectors, range(0, 6_000, 100))
    assert [row[:2] for row in actual] == [row[:2] for row in exact]
    assert actual == sorted(
        actual, key=lambda row: (row.query_id, row.score, row.vec_id)
    )
    assert [row.score for row in actual] == pytest.approx(
        [math.dist(vectors[row[0]], vectors[row[2]]) for row in actual], rel=1e-14
    )
    hits = {(row[0], row[2]) for row in actual}
    assert (
        np.mean(
            [
                (query_id, vec_id) in hits
                for query_id, _, vec_id, distance in exact
                if distance > 0
            ]
        )
        >= 0.95
    )


def test_small_blocks_preserve_exact_results_and_lower_recall_prunes_search(spark):
    vectors = random_vectors(900, 7) | dict.fromkeys(range(900, 1_200), [1.0] * 7)
    vectors_df = table(spark, "embeddings", list(vectors.items()))
    index = neighbours.build_index(vectors_df, centroids=6, sample_rows=300)
    queries_df = vectors_df.filter("vec_id % 10 = 0")
    exact_df = neighbours.search(
        index, queries_df, recall=1, block_entries=100, block_queries=40
    )
    assert_same_rows(
        exact_df.collect(), reference_neighbours(vectors, range(0, 1_200, 10))
    )
    assert (
        0.6
        <= neighbours.measure_recall(
            neighbours.search(index, queries_df, recall=0.6), exact_df
        )
        < 0.95
    )


def test_search_limits_distance_computations_and_replication_on_clustered_vectors(
    spark, monkeypatch
):
    rng = np.random.default_rng(5)
    points = rng.normal(size=(100, 16))[np.arange(8_000) % 100] * 5 + rng.normal(
        size=(8_000, 16)
    )
    vectors = dict(enumerate(points.astype(np.float32).tolist()))
    distance_count, shuffled_count = (
        spark.sparkContext.accumulator(0) for _ in range(2)
    )
    distance_fn = neighbours._distances
    rerank_fn = neighbours._rerank
    monkeypatch.setattr(
        neighbours,
        "_distances",
        lambda query, rows: distance_count.add(len(rows)) or distance_fn(query, rows),
    )
    monkeypatch.setattr(
        neighbours,
        "_rerank",
        lambda *args: shuffled_count.add(len(args[1])) or rerank_fn(*args),
    )

    vectors_df = table(spark, "embeddings", list(vectors.items()))
    query_ids = range(0, 8_000, 41)
    index = neighbours.build_index(vectors_df)
    actual = neighbours.search(
        index, vectors_df.filter("vec_id % 41 = 0"), block_entries=200, block_queries=8
    ).collect()
    hits = {(row.query_id, row.id) for row in actual}
    assert (
        np.mean(
            [
                (query_id, vec_id) in hits
                for query_id, _, vec_id, _ in reference_neighbours(vectors, query_ids)
            ]
        )
        >= 0.95
    )
    assert len(actual) <= distance_count.value < 0.03 * len(query_ids) * len(vectors)
    assert 0 < shuffled_count.value < 2 * len(vectors)


def test_nearby_vectors_with_large_norms_are_ranked_exactly(spark):
    # With components around 1e9, the squared norms lack the floating-point precision to resolve these distances.
    vectors = dict(
        enumerate((1e9 + np.random.default_rng(3).integers(0, 4, (400, 5))).tolist())
    )
    vectors |= dict.fromkeys(range(400, 440), vectors[7])
    vectors_df = spark.createDataFrame(
        pa.table({"vec_id": list(vectors), "embedding": list(vectors.values())})
    )
    result_df = neighbours.search(
        neighbours.build_index(vectors_df), vectors_df, neighbours=3, recall=1
    )
    assert_same_rows(result_df.collect(), reference_neighbours(vectors, vectors, 3))


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_vectors = {0: [1.0, 0.0], 1: [0.0, 1.0], 2: [0.0, -1.0], -100: [1.0, 0.0]}
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [1.0, 2.0, 3.0],
    ]
    rows = [
        *valid_vectors.items(),
        *valid_vectors.items(),
        (1, [5.0, 5.0]),
        (None, [1.0, 1.0]),
        *enumerate(invalid_vectors, 10),
    ]
    vectors_df = with_conflicting_columns(table(spark, "embeddings", rows))
    assert_same_rows(
        neighbours.search(neighbours.build_index(vectors_df), vectors_df).collect(),
        reference_neighbours(valid_vectors, valid_vectors),
    )


@pytest.mark.parametrize("rows", [[], [(0, [3.0])]], ids=["empty", "alone"])
def test_returns_no_neighbours_without_candidates(spark, corpus, rows):
    assert queries.nearest_neighbours(spark, corpus(embeddings=rows)).isEmpty()
