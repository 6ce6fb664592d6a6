"""Compute exact percentiles over any number of rows in bounded memory.

Spark's built-in ``percentile`` collects all distinct values of a group in one task. This module
builds a histogram instead. The counts identify the bin containing a target rank; that bin is split
and recounted until the rank resolves to a known value. Each split narrows the range by a factor of
several thousand, so a few scans of one column are enough, and only bin counts are shuffled.
"""

import math
from collections import defaultdict
from collections.abc import Hashable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    log1p,
    rint,
    signum,
    when,
)

# The initial bins are log-scaled, which suits heavy-tailed distributions and covers the
# full range of a double in under 23,000 bins.
BINS_PER_LOG_UNIT = 16
BINS_PER_SPLIT = 4096


class _Bin(NamedTuple):
    low: float
    high: float
    rows: int


def exact_percentiles(
    df: DataFrame, value: Column | str, probabilities: Sequence[float]
) -> list[float] | None:
    """Return a column's percentiles, interpolated at rank ``p * (n - 1)``, or None if it has no values."""
    return exact_percentiles_by(df, lit(0), value, probabilities).get(0)


def exact_percentiles_by(
    df: DataFrame,
    group: Column | str,
    value: Column | str,
    probabilities: Sequence[float],
) -> dict[Hashable, list[float]]:
    """Return percentiles per group for a fixed, low-cardinality key such as project type.

    Nulls and NaN are ignored. The input is scanned several times and must not change between scans,
    so pass a materialized table.
    """
    values = df.select(group, value).toDF("group", "value")
    values = values.withColumn("value", col("value").cast("double")).dropna()
    bins = _count_bins(
        values, signum("value") * rint(log1p(F.abs("value")) * BINS_PER_LOG_UNIT)
    )
    ranks = {
        key: [
            probability * (sum(bin.rows for bin in group_bins) - 1)
            for probability in probabilities
        ]
        for key, group_bins in bins.items()
    }
    rank_values = _values_at_ranks(values, bins, ranks)
    return {
        key: [
            _between(
                rank_values[key, math.floor(rank)],
                rank_values[key, math.ceil(rank)],
                rank % 1,
            )
            for rank in target_ranks
        ]
        for key, target_ranks in ranks.items()
    }


def _values_at_ranks(
    values: DataFrame,
    bins: dict[Hashable, list[_Bin]],
    ranks: dict[Hashable, list[float]],
) -> dict[tuple[Hashable, int], float]:
    """Return each group's values at the floor and ceiling of its target ranks."""
    searches = {
        (key, integer_rank): _locate_rank(bins[key], integer_rank)
        for key, target_ranks in ranks.items()
        for rank in target_ranks
        for integer_rank in (math.floor(rank), math.ceil(rank))
    }
    while unresolved := {
        (key, bin) for (key, _), (bin, _) in searches.items() if bin.low < bin.high
    }:
        sub_bins = _count_bins(values, _split(unresolved))
        for (key, rank), (bin, offset) in searches.items():
            if bin.low < bin.high:
                bins_in_range = (
                    sub_bin
                    for sub_bin in sub_bins[key]
                    if bin.low <= sub_bin.low <= bin.high
                )
                searches[key, rank] = _locate_rank(bins_in_range, offset)
    return {target: bin.low for target, (bin, _) in searches.items()}


def _count_bins(values: DataFrame, bin_id: Column) -> dict[Hashable, list[_Bin]]:
    binned = values.withColumn("bin", bin_id).filter(col("bin").isNotNull())
    counts = binned.groupBy("group", "bin").agg(
        F.min("value"), F.max("value"), count("*")
    )
    bins = defaultdict(list)
    for key, *stats in counts.drop("bin").collect():
        bins[key].append(_Bin(*stats))
    return bins


def _split(bins: Iterable[tuple[Hashable, _Bin]]) -> Column:
    """Map each value to the ID of an equal-width sub-bin, or null if it is outside the given bins."""
    cases = defaultdict(str)
    for index, (key, bin) in enumerate(sorted(bins)):
        sub_bin_sql = f"floor((value - {bin.low!r}D) / {bin.high - bin.low!r}D * {BINS_PER_SPLIT})"
        cases[
            key
        ] += f" WHEN value BETWEEN {bin.low!r}D AND {bin.high!r}D THEN {sub_bin_sql} + {index * (BINS_PER_SPLIT + 1)}"
    return coalesce(
        *(
            when(col("group") == key, expr(f"CASE{clauses} END"))
            for key, clauses in cases.items()
        )
    )


def _locate_rank(bins: Iterable[_Bin], rank: int) -> tuple[_Bin, int]:
    """Return the bin containing a rank and the offset within it, or a single-value bin at either boundary."""
    for bin in sorted(bins):
        if rank in (0, bin.rows - 1):
            value = bin.high if rank else bin.low
            return _Bin(value, value, 1), 0
        if rank < bin.rows:
            return bin, rank
        rank -= bin.rows
    raise RuntimeError(
        "the rows changed between scans; take percentiles of a stored table"
    )


def _between(low: float, high: float, fraction: float) -> float:
    return low if low == high else low + (high - low) * fraction
