"""Lloyd's k-means on integer-quantized vectors, using built-in Spark expressions.

Integer sums are order-independent, so results are deterministic across Spark clusters and task
retries. Centroids are passed to each iteration as array literals. Each iteration is a single scan
with map-side partial aggregation, so skewed cluster sizes add no extra cost.
"""

import hashlib
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    expr,
    floor,
    forall,
    greatest,
    least,
    lit,
    sha2,
    size,
    struct,
    transform,
    try_add,
    try_multiply,
    zip_with,
)

from marginbook.llm.rows import column
from marginbook.sources.scratch import interim_tables, materialize

# 64-bit limits: a coordinate bound that keeps sums from overflowing, and the maximum squared distance.
GRID_LIMIT = 1 << 40
MAX_SQUARED_DISTANCE = (1 << 63) - 1

Point = tuple[int, ...]


@dataclass(frozen=True)
class QuantizationGrid:
    """Quantizes vectors of length ``dimensions`` by mapping each component to the integer ``floor(scale * x)``."""

    dimensions: int = 64
    scale: float = 64

    def points(
        self, vectors: DataFrame, id_column: str, vector_column: str
    ) -> DataFrame:
        """Return the ``id`` and quantized ``point`` of each vector with the expected length and only finite values."""
        df = vectors.select(
            column(id_column), column(vector_column).cast("array<double>")
        ).toDF("id", "vector")
        is_valid = (size("vector") == self.dimensions) & forall(
            "vector", lambda x: F.abs(x) < math.inf
        )
        low, high = lit(-GRID_LIMIT), lit(GRID_LIMIT)
        point = transform(
            "vector", lambda x: floor(least(greatest(x * self.scale, low), high))
        )
        return df.filter(is_valid).select("id", point.alias("point"))


@dataclass(frozen=True)
class Clustering:
    """A fitted k-means model: centroids indexed by cluster id, and their quantization grid."""

    centroids: tuple[Point, ...]
    grid: QuantizationGrid = QuantizationGrid()

    def digests(self) -> list[str]:
        """Return the SHA-256 of each centroid's comma-separated components, for comparing fitted models."""
        return [
            hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest()
            for centroid in self.centroids
        ]

    def nearest(self, point_column: str) -> Column:
        """Return the squared ``distance`` to the nearest centroid and its ``cluster``. Ties go to the lowest id."""
        literals = ", ".join(
            f"array({', '.join(map(str, centroid))})" for centroid in self.centroids
        )

        def score_centroid(centroid: Column, index: Column) -> Column:
            diffs = zip_with(point_column, centroid, lambda x, y: x - y)
            sq_dist = aggregate(
                diffs,
                expr("0L"),
                lambda acc, diff: try_add(acc, try_multiply(diff, diff)),
            )
            return struct(
                coalesce(sq_dist, lit(MAX_SQUARED_DISTANCE)).alias("distance"),
                index.alias("cluster"),
            )

        return array_min(
            transform(
                expr(f"array({literals})").cast("array<array<long>>"), score_centroid
            )
        )


def fit_clusters(
    vectors: DataFrame,
    clusters: int = 16,
    rounds: int = 3,
    seed: int = 1,
    grid: QuantizationGrid = QuantizationGrid(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> Clustering:
    """Fit k-means on all valid vectors, initializing from those with the smallest SHA-256 of ``<seed>:<id>``.

    Each iteration updates every centroid to the mean of its assigned vectors, rounded down. The centroid
    of an empty cluster is left unchanged, which includes the second of two identical centroids.

    Vectors that are null, have the wrong length, or contain a null or non-finite component are ignored.
    Duplicate rows all count. Rows with a null id are included, but are chosen last for initialization.
    Coordinates are clipped to ``GRID_LIMIT``. Other columns are not read. With fewer vectors than
    ``clusters``, there is one centroid per vector, and empty input yields no centroids.
    """
    if clusters < 1:
        raise ValueError("at least one cluster must be asked for")
    with interim_tables(vectors.sparkSession) as checkpoint:
        points = checkpoint(grid.points(vectors, id_column, vector_column))
        sample_key = sha2(concat(lit(f"{seed}:"), col("id").cast("string")), 256)
        initial_rows = (
            points.withColumn("lot", sample_key)
            .orderBy(asc_nulls_last("lot"), "point")
            .take(clusters)
        )
        clustering = Clustering(tuple(tuple(row.point) for row in initial_rows), grid)
        for _ in range(rounds):
            if (updated := _update_centroids(points, clustering)) == clustering:
                break
            clustering = updated
    return clustering


def assign_clusters(
    vectors: DataFrame,
    clustering: Clustering,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return the ``id``, nearest ``cluster`` and squared ``distance`` of every row that ``fit_clusters`` would use.

    No shuffle is required. Distances that overflow 64 bits are capped at ``MAX_SQUARED_DISTANCE``.
    If there are no centroids, ``cluster`` and ``distance`` are null.
    """
    points = clustering.grid.points(vectors, id_column, vector_column)
    return points.withColumn("nearest", clustering.nearest("point")).select(
        "id", "nearest.cluster", "nearest.distance"
    )


def with_inertia(assignments: DataFrame) -> DataFrame:
    """Add per-cluster and total inertia (sums of squared distances), or null where a sum overflows 64 bits."""
    assignments = materialize(assignments)
    exact_sum = F.sum(col("distance").cast("decimal(20,0)"))
    sums = dict(
        assignments.dropna(subset="cluster").groupBy("cluster").agg(exact_sum).collect()
    )
    inertias = [
        int(sums.get(cluster, 0)) for cluster in range(max(sums, default=0) + 1)
    ]

    def as_long(value: int) -> Column:
        return lit(value if value <= MAX_SQUARED_DISTANCE else None).cast("long")

    cluster_inertia = array(*map(as_long, inertias))[col("cluster")]
    return assignments.withColumns(
        {"cluster_inertia": cluster_inertia, "inertia": as_long(sum(inertias))}
    )


def _update_centroids(points: DataFrame, clustering: Clustering) -> Clustering:
    assignments = points.select(
        clustering.nearest("point")["cluster"].alias("cluster"), "point"
    )
    dimension_sums = (
        expr(f"sum(point[{dim}])") for dim in range(clustering.grid.dimensions)
    )
    centroids = list(clustering.centroids)
    for cluster, count, *sums in (
        assignments.groupBy("cluster").agg(F.count("*"), *dimension_sums).collect()
    ):
        centroids[cluster] = tuple(total // count for total in sums)
    return Clustering(tuple(centroids), clustering.grid)
