"""Test k-means clustering against a pure-Python, integer-arithmetic implementation of Lloyd's algorithm."""

import hashlib
import math

import numpy as np
import pytest

from marginbook.llm import queries
from marginbook.llm.clustering import (
    MAX_SQUARED_DISTANCE,
    Clustering,
    QuantizationGrid,
    assign_clusters,
    fit_clusters,
    with_inertia,
)
from tests.llm.corpus import sort_rows, table, with_conflicting_columns

GRID_2D = QuantizationGrid(dimensions=2, scale=1)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def reference_clusters(rows: list[tuple]) -> list[tuple]:
    points = [(vec_id, [math.floor(64 * x) for x in vector]) for vec_id, vector in rows]
    centroids = [
        point for _, point in sorted(points, key=lambda row: sha256(f"1:{row[0]}"))[:16]
    ]

    def find_nearest_centroid(point: list[int]) -> tuple[int, int]:
        squared_distances = (
            sum((x - centre) ** 2 for x, centre in zip(point, centroid))
            for centroid in centroids
        )
        return min(
            (distance, cluster_id)
            for cluster_id, distance in enumerate(squared_distances)
        )

    for _ in range(3):
        labels = [find_nearest_centroid(point)[1] for _, point in points]
        for cluster_id in set(labels):
            members = [
                point
                for (_, point), label in zip(points, labels)
                if label == cluster_id
            ]
            centroids[cluster_id] = [
                sum(coordinates) // len(members) for coordinates in zip(*members)
            ]
    assignments = [(vec_id, *find_nearest_centroid(point)) for vec_id, point in points]
    inertia = [
        sum(distance for _, distance, label in assignments if label == cluster_id)
        for cluster_id in range(16)
    ]
    return [
        (
            vec_id,
            label,
            distance,
            inertia[label],
            sum(inertia),
            sha256(",".join(map(str, centroids[label]))),
        )
        for vec_id, distance, label in assignments
    ]


def random_vectors(count: int) -> list[list[float]]:
    return (
        np.random.default_rng(count)
        .normal(size=(count, 64))
        .astype(np.float32)
        .tolist()
    )


@pytest.mark.parametrize("count", [0, 5, 300])
def test_clusters_match_reference_with_invalid_tied_and_duplicate_rows(
    spark, corpus, count
):
    vectors = random_vectors(count)
    valid_rows = list(
        enumerate(
            [*vectors, *vectors[:1] * (count // 2), *[[-0.0] * 64] * bool(count)], -3
        )
    )
    valid_rows += valid_rows[:2]
    invalid_vectors = [
        None,
        [],
        [1.0] * 63,
        [1.0] * 65,
        *([1.0] * 63 + [x] for x in (None, math.nan, -math.inf)),
    ]
    result_df = queries.embedding_clusters(
        spark, corpus(embeddings=[*enumerate(invalid_vectors, 9_000), *valid_rows])
    )
    assert sort_rows(result_df) == sort_rows(reference_clusters(valid_rows))


def test_means_round_down_and_empty_cluster_keeps_its_centroid(spark):
    rows = [(1, [0.0, 0.0]), (1, [0.0, 0.0]), (None, [-1.0, 8.0])]
    vectors_df = with_conflicting_columns(table(spark, "embeddings", rows)).selectExpr(
        "*", "1 AS point", "2 AS cluster"
    )
    model = fit_clusters(vectors_df, clusters=2, rounds=1, grid=GRID_2D)
    assert model.centroids == ((-1, 2), (0, 0))
    assert sort_rows(assign_clusters(vectors_df, model)) == [
        (1, 1, 0),
        (1, 1, 0),
        (None, 0, 36),
    ]


def test_int64_overflow_does_not_fail_the_job(spark):
    vectors_df = table(
        spark,
        "embeddings",
        [(1, [3e38, -3e38]), (2, [3e38, 3e38]), (3, [2.0**31, 1.0])],
    )
    assignments_df = with_inertia(
        assign_clusters(vectors_df, Clustering(((-(2**33), 0), (0, 0)), GRID_2D))
    )
    assert sorted(assignments_df.collect()) == [
        (1, 0, MAX_SQUARED_DISTANCE, None, None),
        (2, 0, MAX_SQUARED_DISTANCE, None, None),
        (3, 1, 2**62 + 1, 2**62 + 1, None),
    ]
    assert len(fit_clusters(vectors_df, clusters=1, grid=GRID_2D).centroids) == 1


def test_cluster_assignment_runs_in_jvm_without_shuffle(spark, capsys):
    assign_clusters(
        table(spark, "embeddings", []).repartition(1),
        Clustering(((0, 0), (5, 5)), GRID_2D),
    ).explain(True)
    plan = capsys.readouterr().out
    assert all(function in plan for function in ("zip_with", "aggregate(", "array_min"))
    assert (
        "Python" not in plan and "Join" not in plan and "hashpartitioning" not in plan
    )
