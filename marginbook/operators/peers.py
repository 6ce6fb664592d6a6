"""Benchmark each project against its nearest neighbors by hours within the same project type.

In one dimension, nearest neighbors are adjacent in sort order. Projects get a global row number
ordered by hours, and each searches only a fixed range of rows around its level (same type and hours).
Ties are broken by register order, so only the first few rows of a large level can be peers.
The leading codes of such a level each get a benchmark; the rest share one computed from the leading rows.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    lit,
    median,
    sequence,
    struct,
    when,
)

from marginbook.functions.arithmetic import round_for_comparison
from marginbook.operators.joins import lookup_join
from marginbook.operators.ranking import number_rows, top_rows_per_group
from marginbook.operators.registers import is_complete
from marginbook.settings import REGISTER_ORDER
from marginbook.sources.schemas import SHEET_POSITION
from marginbook.sources.scratch import materialize

DEFAULT_NUM_PEERS = 20
# Maps each output column to the metric whose peer median it holds.
BENCHMARKS = {
    "peer_price": "contract_price",
    "peer_margin": "profit_margin",
    "peer_efficiency": "efficiency_score",
}
LEVEL_KEYS = ["project_type", "hours"]
SUBJECT_KEYS = [*LEVEL_KEYS, "project_code"]
BLOCK_KEYS = ["project_type", "block"]
# Larger blocks replicate fewer rows from adjacent blocks, but each project scans more out-of-range rows.
BLOCK_SIZE_FACTOR = 2
# Approximate upper bound on the (project, candidate) pairs sorted by one task.
PAIRS_PER_TASK = 100_000


def peer_benchmark(
    financials: DataFrame, num_peers: int = DEFAULT_NUM_PEERS
) -> DataFrame:
    """Return each complete project with positive hours, with the medians of its ``num_peers`` nearest peers.

    Rows with the project's own code are never peers. ``peer_distance`` is the difference in hours to
    the farthest peer, and ``profit_gap`` is the profit earned beyond the peers' median profit per hour.
    Both are null for a project without peers.
    """
    if num_peers < 1:
        raise ValueError("at least one peer must be asked for")
    project_columns = [
        *REGISTER_ORDER,
        "project_code",
        "total_hours",
        *BENCHMARKS.values(),
    ]
    rounded = financials.select(
        *project_columns, round_for_comparison("total_hours").alias("hours")
    )
    projects = materialize(rounded.filter(is_complete() & (col("hours") > 0)))

    candidates = _rank_peer_candidates(projects, num_peers)
    leading_rows = candidates.filter(col("position") <= num_peers)
    nearest_peers = _find_nearest_peers(
        leading_rows.filter("nth_of_code = 1"), candidates, num_peers, projects.count()
    )
    code_stats = (
        nearest_peers.groupBy("block", *SUBJECT_KEYS)
        .agg(_aggregate_peer_stats().alias("of_code"))
        .drop("block")
    )
    tied_peers = leading_rows.filter(col("level_rows") > num_peers).withColumn(
        "distance", lit(0.0)
    )
    level_stats = tied_peers.groupBy(LEVEL_KEYS).agg(
        _aggregate_peer_stats().alias("of_crowd")
    )

    joined = lookup_join(
        lookup_join(projects, level_stats, LEVEL_KEYS), code_stats, SUBJECT_KEYS
    )
    benchmarked = joined.withColumn(
        "benchmark", coalesce("of_code", "of_crowd")
    ).select(*project_columns, "benchmark.*")
    profit_gap = (col("efficiency_score") - col("peer_efficiency")) * col("total_hours")
    return benchmarked.fillna(0, ["peers"]).withColumn("profit_gap", profit_gap)


def _aggregate_peer_stats() -> Column:
    """Return an aggregate struct with the peer count, maximum ``distance`` and metric medians."""
    medians = (median(metric).alias(name) for name, metric in BENCHMARKS.items())
    return struct(
        count("*").alias("peers"), F.max("distance").alias("peer_distance"), *medians
    )


def _rank_peer_candidates(projects: DataFrame, num_peers: int) -> DataFrame:
    """Keep enough leading rows per level that ``num_peers`` remain after excluding any single code.

    ``position`` is the row's rank among its level's ``level_rows``; ``place`` is its global row number.
    """
    top_per_code = top_rows_per_group(
        projects.drop("total_hours"), SUBJECT_KEYS, REGISTER_ORDER, num_peers
    )
    ranked = top_per_code.withColumnRenamed("position", "nth_of_code")
    eligible = top_rows_per_group(
        ranked, LEVEL_KEYS, [*REGISTER_ORDER, "nth_of_code"], 2 * num_peers
    )
    with_level_size = eligible.withColumn(
        "level_rows", count("*").over(Window.partitionBy(*LEVEL_KEYS))
    )
    return number_rows(with_level_size, [*LEVEL_KEYS, "position"], "place")


def _find_nearest_peers(
    subjects: DataFrame, candidates: DataFrame, num_peers: int, max_rows: int
) -> DataFrame:
    """Return the metrics and ``distance`` of each subject's nearest peers.

    ``subjects`` is a subset of ``candidates``, which has at most ``max_rows`` rows. Candidates are
    partitioned into overlapping blocks, each covering the full search range of its subjects.
    Pairs are joined and ranked within a ``block``, so grouping by it avoids another shuffle.
    """
    # A backward search enters the farthest level at its last row, but must reach its first rows, which win ties.
    lookback = 3 * num_peers
    lookahead = 2 * num_peers - 1
    window_size = lookback + lookahead + 1
    max_pairs = max_rows * min(window_size, max_rows)
    num_partitions = max(
        candidates.sparkSession.sparkContext.defaultParallelism,
        math.ceil(max_pairs / PAIRS_PER_TASK),
    )

    def get_block_id(row_number: Column) -> Column:
        return floor(row_number / (window_size * BLOCK_SIZE_FACTOR))

    row_number = col("place")
    level_start = row_number - col("position") + 1
    # A level at its row limit has enough candidates without looking back.
    window_start = when(col("level_rows") > lookahead, level_start).otherwise(
        level_start - lookback
    )
    subject_rows = subjects.select(
        *SUBJECT_KEYS,
        get_block_id(level_start).alias("block"),
        window_start.alias("first"),
        (level_start + lookahead).alias("last"),
    )
    replicated = candidates.withColumn(
        "block",
        explode(
            sequence(
                get_block_id(row_number - lookahead),
                get_block_id(row_number + lookback),
            )
        ),
    )
    subject_rows = subject_rows.repartition(num_partitions, *BLOCK_KEYS).alias("own")
    peer_rows = replicated.repartition(num_partitions, *BLOCK_KEYS).alias("peer")
    is_candidate = expr(
        "peer.place BETWEEN own.first AND own.last AND peer.project_code <> own.project_code"
    )
    pairs = (
        subject_rows.join(peer_rows, BLOCK_KEYS)
        .filter(is_candidate)
        .select(
            *(f"own.{column}" for column in ("block", *SUBJECT_KEYS)),
            *(f"peer.{column}" for column in (*SHEET_POSITION, *BENCHMARKS.values())),
            round_for_comparison(F.abs(col("peer.hours") - col("own.hours"))).alias(
                "distance"
            ),
        )
    )
    return top_rows_per_group(
        pairs, ["block", *SUBJECT_KEYS], ["distance", *SHEET_POSITION], num_peers
    )
