"""Approximate nearest neighbour search by Euclidean distance, using an inverted multi-index.

Each vector is assigned to a cell. A query probes cells in order of distance until it has enough
candidates, and only those candidates are reranked by exact distance. Consecutive cells are grouped
into tiles, within which entries and queries are cogrouped in blocks of bounded size. A query is
shuffled only to the tiles it probes, and an entry only to the blocks that probe its cell. This avoids
broadcasting either side, and spreads skewed cells and large query sets across multiple tasks.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    ceil,
    coalesce,
    col,
    count_distinct,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from marginbook.llm import arrays
from marginbook.llm.multi_index import (
    Codebooks,
    compute_probe_depths,
    nearest_cells,
    squared_distances,
)
from marginbook.llm.rows import bounded_sample, column
from marginbook.operators.joins import lookup_join, repartition_by_key
from marginbook.operators.ranking import top_rows_per_group
from marginbook.sources.scratch import interim_tables, materialize

VECTORS_PER_CELL = 8
SAMPLES_PER_CENTROID = 20
SAMPLE_ROWS = 20_000
TARGET_RECALL = 0.98
CALIBRATION_QUERIES = 200
BLOCK_ENTRIES = 8_192
BLOCK_QUERIES = 2_048
BLOCK_KEYS = ["tile", "entry_block", "query_block"]
QUERY_BATCH_SIZE = 16
PROBE_SCHEMA = (
    "id long, vector array<double>, tile long, entry_blocks long, cells array<long>"
)
QUERY_BLOCK_KEYS = ["tile", "entry_blocks", "query_block"]
VISITED_CELL_SCHEMA = "tile long, entry_blocks long, query_block long, cell long"
NEIGHBOUR_SCHEMA = "query_id long, id long, distance double"


@dataclass(frozen=True)
class MultiIndex:
    """Materialized index ``entries`` (``id``, ``vector``, ``cell``) with per-cell statistics.

    ``sizes`` is the entry count per cell and ``variety`` the distinct vector count. ``trials`` is a
    small random sample of vectors, used as queries to calibrate the probe depth.
    """

    entries: DataFrame
    codebooks: Codebooks
    sizes: np.ndarray
    variety: np.ndarray
    trials: np.ndarray


@dataclass(frozen=True)
class _Tiling:
    """The ``tile`` assigned to each cell, and the number of entry ``blocks`` in each tile."""

    tile: np.ndarray
    blocks: np.ndarray

    @classmethod
    def of(cls, sizes: np.ndarray, block_entries: int) -> "_Tiling":
        """Pack small cells into tiles that fit in one block, and give each oversized cell its own tile."""
        half_block = max(1, block_entries // 2)
        tile = np.cumsum(
            (np.diff((np.cumsum(sizes) - sizes) // half_block, prepend=0) > 0)
            | (sizes > half_block)
        )
        return cls(
            tile, np.ceil(np.bincount(tile, sizes) / block_entries).astype(np.int64)
        )


def build_index(
    vectors: DataFrame,
    centroids: int | None = None,
    sample_rows: int = SAMPLE_ROWS,
    seed: int = 0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> MultiIndex:
    """Index all valid rows, fitting the codebooks on at most ``sample_rows`` distinct vectors.

    ``centroids`` is the number of centroids for each half of a vector. If omitted, it grows with the
    table, as long as the sample provides ``SAMPLES_PER_CENTROID`` vectors per centroid. The default
    cap is 1,000 centroids (a million cells), reached at 8 million vectors; beyond that, cells get
    larger instead. The driver and every search task hold one count per cell in memory.

    Rows are dropped if the id is null once cast to an integer, or if the vector is null, empty, all
    zeros or has a null or non-finite component. Only vectors of the most common dimension are kept,
    since distance is undefined across dimensions. Duplicate ids are deduplicated to their minimum
    vector. Other columns are not read. With no valid rows, the index and all search results are empty.
    """
    with interim_tables(vectors.sparkSession) as store:
        valid_df = store(_select_valid_vectors(vectors, id_column, vector_column))
        dimension_counts_df = valid_df.groupBy(size("vector").alias("length")).agg(
            *_cell_count_aggregates()
        )
        dimension, _, distinct_count = dimension_counts_df.orderBy(
            desc("size"), "length"
        ).first() or (2, 0, 0)
        valid_df = valid_df.filter(size("vector") == dimension)
        sample_df = bounded_sample(
            valid_df.select("vector"), "vector", distinct_count, sample_rows, seed
        )
        sample = (
            _to_matrix(sample_df.toArrow()["vector"])
            if distinct_count
            else np.ones((1, dimension))
        )
        default_centroids = min(
            1 + math.isqrt(distinct_count // VECTORS_PER_CELL),
            max(1, sample_rows // SAMPLES_PER_CENTROID),
        )
        codebooks = Codebooks.fit(sample, centroids or default_centroids)

        def assign_cells(batch: pa.Array) -> pa.Array:
            return pa.array(codebooks.cells(_to_matrix(batch)))

        entries_df = materialize(
            valid_df.withColumn("cell", arrow_udf(assign_cells, "long")("vector"))
        )
    cells, *counts = (
        values.to_numpy()
        for values in entries_df.groupBy("cell")
        .agg(*_cell_count_aggregates())
        .toArrow()
        .columns
    )
    sizes, distinct_counts = (
        np.bincount(cells, count, codebooks.size) for count in counts
    )
    return MultiIndex(
        entries_df, codebooks, sizes, distinct_counts, sample[:CALIBRATION_QUERIES]
    )


def search(
    index: MultiIndex,
    queries: DataFrame,
    neighbours: int = 10,
    recall: float = TARGET_RECALL,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    block_entries: int = BLOCK_ENTRIES,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Return approximate nearest neighbours as ``query_id``, 1-based ``rank``, ``id`` and exact ``distance``.

    Whole cells are probed until they contain more than ``neighbours`` distinct vectors, and at least
    as many as the calibration queries needed to reach ``recall``. A recall of 1 probes every cell and
    is exact. The entry with the query's own id is excluded, and ties are broken by the smaller id.
    Queries are validated the same way as entries; invalid queries produce no rows.
    """
    if neighbours < 1:
        raise ValueError("at least one neighbour must be asked for")
    probe_depth = max(_depth_for_recall(index, neighbours, recall), neighbours + 1)
    queries = _select_valid_vectors(queries, id_column, vector_column).filter(
        size("vector") == index.trials.shape[1]
    )
    candidates_df, sizes = _select_candidates(index, neighbours)
    tiling = _Tiling.of(sizes, block_entries)
    generate_probes = partial(
        _generate_probes,
        codebooks=index.codebooks,
        variety=index.variety,
        tiling=tiling,
        enough=probe_depth,
    )
    probes_df = materialize(
        repartition_by_key(queries, "id").mapInArrow(generate_probes, PROBE_SCHEMA)
    )
    block_counts_df = probes_df.groupBy("tile").agg(
        ceil(F.count("*") / block_queries).alias("query_blocks")
    )
    probes_df = lookup_join(probes_df, block_counts_df, ["tile"]).withColumn(
        "query_block", _assign_block(col("query_blocks"))
    )
    visited_cells_df = (
        probes_df.select(*QUERY_BLOCK_KEYS, "cells")
        .groupBy(QUERY_BLOCK_KEYS)
        .applyInArrow(_visited_cells, VISITED_CELL_SCHEMA)
    )
    entries_df = candidates_df.join(materialize(visited_cells_df), "cell").withColumn(
        "entry_block", _assign_block(col("entry_blocks"))
    )
    probes_df = probes_df.withColumn(
        "entry_block", _explode_blocks(col("entry_blocks"))
    )

    def rerank_block(probe_table: pa.Table, entry_table: pa.Table) -> pa.Table:
        return _rerank(probe_table, entry_table, neighbours)

    blocks = (
        repartition_by_key(probes_df, *BLOCK_KEYS)
        .groupBy(BLOCK_KEYS)
        .cogroup(repartition_by_key(entries_df, *BLOCK_KEYS).groupBy(BLOCK_KEYS))
    )
    nearest_df = top_rows_per_group(
        blocks.applyInArrow(rerank_block, NEIGHBOUR_SCHEMA),
        ["query_id"],
        ["distance", "id"],
        neighbours,
    )
    return nearest_df.select(
        "query_id", col("position").alias("rank"), "id", "distance"
    )


def measure_recall(approximate: DataFrame, exact: DataFrame) -> float | None:
    """Return the fraction of ``exact`` neighbours found in ``approximate``, or None if ``exact`` is empty."""
    hits_df = exact.join(
        approximate.select("query_id", "id", lit(1).alias("hit")),
        ["query_id", "id"],
        "left",
    )
    return hits_df.agg(avg(coalesce("hit", lit(0)))).first()[0]


def _select_candidates(
    index: MultiIndex, neighbours: int
) -> tuple[DataFrame, np.ndarray]:
    """Return the candidate entries and an upper bound on their count per cell.

    Ties are broken by the smaller id, so only the first ``neighbours`` duplicates of a vector can be
    returned, plus one in case the query's own entry is excluded. Further duplicates can be pruned.
    """
    if (index.sizes - index.variety).max() <= neighbours:
        return index.entries, index.sizes
    candidates_df = top_rows_per_group(
        index.entries, ["cell", "vector"], ["id"], neighbours + 1
    )
    return candidates_df, np.minimum(index.sizes, index.variety * (neighbours + 1))


def _depth_for_recall(index: MultiIndex, neighbours: int, recall: float) -> float:
    """Return the number of distinct vectors the calibration queries must probe to reach ``recall``.

    The ground truth comes from one brute-force scan of all entries, so the depth is tuned to this table.
    """
    if recall >= 1 or index.variety.sum() <= neighbours + 1:
        return math.inf
    calibration_queries = index.trials

    def find_nearest_per_batch(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sq_distances = squared_distances(
                calibration_queries, _to_matrix(batch["vector"])
            )
            top_k = np.argpartition(sq_distances, min(neighbours, len(batch) - 1))[
                :, : neighbours + 1
            ]
            query_idx = np.indices(top_k.shape)[0].ravel()
            row_idx = top_k.ravel()
            yield pa.record_batch(
                {
                    "trial": query_idx,
                    "cell": batch["cell"].take(row_idx),
                    "distance": sq_distances[query_idx, row_idx],
                }
            )

    distances_df = index.entries.mapInArrow(
        find_nearest_per_batch, "trial long, cell long, distance double"
    )
    # Each calibration query is itself in the index, so drop the self-match at position 1.
    ground_truth = (
        top_rows_per_group(
            distances_df, ["trial"], ["distance", "cell"], neighbours + 1
        )
        .filter("position > 1")
        .toArrow()
    )
    query_indices = ground_truth["trial"].to_numpy()
    neighbour_cells = ground_truth["cell"].to_numpy()
    required_depths = [
        compute_probe_depths(*distances, index.variety)[
            neighbour_cells[query_indices == query_idx]
        ]
        for query_idx, distances in enumerate(
            zip(*index.codebooks.distances(calibration_queries))
        )
    ]
    return float(np.quantile(np.concatenate(required_depths), recall))


def _cell_count_aggregates() -> tuple[Column, Column]:
    return F.count("*").alias("size"), count_distinct(xxhash64("vector")).alias(
        "variety"
    )


def _select_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    df = df.select(
        column(id_column).cast("long"), column(vector_column).cast("array<double>")
    ).toDF("id", "vector")
    is_finite = forall("vector", lambda value: F.abs(value) < math.inf)
    valid_df = df.filter(
        col("id").isNotNull() & is_finite & exists("vector", lambda value: value != 0)
    )
    return valid_df.groupBy("id").agg(F.min("vector").alias("vector"))


def _assign_block(num_blocks: Column) -> Column:
    return pmod(xxhash64("id"), num_blocks)


def _explode_blocks(num_blocks: Column) -> Column:
    return explode(sequence(lit(0), num_blocks - 1))


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)


def _generate_probes(
    batches: Iterator[pa.RecordBatch],
    codebooks: Codebooks,
    variety: np.ndarray,
    tiling: _Tiling,
    enough: float,
) -> Iterator[pa.RecordBatch]:
    """Emit one row per query and tile, listing the cells the query probes in that tile."""
    distinct_counts = variety.tolist()
    for batch in (
        chunk
        for input_batch in batches
        for chunk in pa.table(input_batch).to_batches(QUERY_BATCH_SIZE)
    ):
        query_cell_keys = []
        for query_idx, distances in enumerate(
            zip(*codebooks.distances(_to_matrix(batch["vector"])))
        ):
            cells, depth = [], 0
            for cell in nearest_cells(*distances):
                if distinct_counts[cell]:
                    cells.append(cell)
                    if (depth := depth + distinct_counts[cell]) >= enough:
                        break
            query_cell_keys.append(
                query_idx * codebooks.size + np.sort(np.array(cells, np.int64))
            )
        query_idx, cell = np.divmod(np.concatenate(query_cell_keys), codebooks.size)
        query_tile_keys, lengths = np.unique(
            query_idx * len(tiling.blocks) + tiling.tile[cell], return_counts=True
        )
        query_idx, tile = np.divmod(query_tile_keys, len(tiling.blocks))
        routing_columns = {
            "tile": tile,
            "entry_blocks": tiling.blocks[tile],
            "cells": arrays.to_list_array(cell, lengths),
        }
        yield pa.record_batch(
            {name: batch[name].take(query_idx) for name in ("id", "vector")}
            | routing_columns
        )


def _visited_cells(probes: pa.Table) -> pa.Table:
    """Return the distinct cells of a tile that are probed by the queries in one block."""
    cells = pc.unique(pc.list_flatten(probes["cells"]))
    return pa.table(
        {name: pa.repeat(probes[name][0], len(cells)) for name in QUERY_BLOCK_KEYS}
        | {"cell": cells}
    )


def _rerank(probes: pa.Table, entries: pa.Table, neighbours: int) -> pa.Table:
    """Return each query's nearest entries in this block, computing distances only within its probed cells."""
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(probes) and len(entries):
        entries = entries.sort_by("cell")
        ids = entries["id"].to_numpy()
        cells = entries["cell"].to_numpy()
        vectors = _to_matrix(entries["vector"])
        for query_id, query, probed_cells in zip(
            probes["id"].to_pylist(), _to_matrix(probes["vector"]), probes["cells"]
        ):
            starts, ends = (
                cells.searchsorted(probed_cells.values.to_numpy(), side)
                for side in ("left", "right")
            )
            rows = arrays.concat_ranges(starts, ends - starts)
            rows = rows[ids[rows] != query_id]
            distances = _distances(query, vectors[rows])
            top_k = np.lexsort((ids[rows], distances))[:neighbours]
            results.append(
                (np.full(len(top_k), query_id), ids[rows[top_k]], distances[top_k])
            )
    return pa.table(
        [np.concatenate(values) for values in zip(*results)],
        ["query_id", "id", "distance"],
    )


def _distances(query: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute distances by subtraction, since a matrix product loses precision for nearby vectors with large norms."""
    differences = vectors - query
    return np.sqrt(np.square(differences, out=differences).sum(1))
