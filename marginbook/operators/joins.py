"""Join and partitioning helpers that are robust to data skew."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftrightunsigned,
    struct,
    xxhash64,
)

# Creating a file costs about as much as shuffling this many narrow rows.
ROWS_PER_FILE = 50_000
# Maximum number of 64-bit words in a Bloom filter, regardless of the number of keys.
SIEVE_WORDS = 2**20
# Maximum number of narrow rows to broadcast as a hash table.
BROADCAST_ROWS = 200_000
# Approximate maximum number of rows for one task to sort.
ROWS_PER_RANGE = 200_000


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join to a lookup table that has one row per key. The join keys must have the same types on both sides.

    Spark broadcasts the lookup table if its measured size is small enough. Otherwise it shuffles,
    and adaptive query execution (AQE) splits skewed partitions across tasks, but only if the join
    reads both sides directly from a shuffle. A table just aggregated by the key would reuse its
    partitioning, which prevents the split. Adding the key hash to the join condition forces a new
    shuffle on both sides, and gives the sort a short prefix to compare instead of long, similar codes.
    """
    key_hash = xxhash64(*keys)
    left, right = (side.withColumn("key_hash", key_hash) for side in (df, lookup_df))
    return left.join(right, ["key_hash", *keys], how).drop("key_hash")


def disable_broadcast_if_large(df: DataFrame) -> DataFrame:
    """Count the rows eagerly and add a sort-merge join hint if there are too many to broadcast.

    Spark estimates table size from file size, but positions and labels take a hundred times that in
    memory. A sort-merge join gives each task only its own partition, and can spill to disk.
    """
    return df.hint("merge") if df.count() > BROADCAST_ROWS else df


def unseen(batch: DataFrame, existing: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of a cached batch whose keys are not in the existing table, which may be far larger.

    An anti join alone would shuffle the whole table. A semi join on the batch's keys first lets Spark
    broadcast a small batch and scan the table without shuffling it.
    """
    keys = list(keys)
    return batch.join(existing.join(batch, keys, "left_semi"), keys, "left_anti")


def build_bloom_filter(*key_dfs: DataFrame) -> DataFrame:
    """Build a Bloom filter of the given rows for ``split_by_bloom_filter``, as a bounded table of ``bits`` per ``word``."""
    masks = (key_df.select(*_bloom_word_and_mask(key_df.columns)) for key_df in key_dfs)
    return (
        reduce(DataFrame.union, masks).groupBy("word").agg(bit_or("mark").alias("bits"))
    )


def split_by_bloom_filter(
    df: DataFrame, bloom_filter: DataFrame, *keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows, without a shuffle, into those where any key may be in the Bloom filter and those where none is.

    ``bloom_filter`` is the materialized output of ``build_bloom_filter``. Keys must have the same types
    as when the filter was built; null is treated as a regular value. A more saturated filter only
    adds false positives to the first DataFrame, so follow up with an exact join.
    """
    flagged = df.withColumn("caught", lit(False))
    might_contain = col("bits").bitwiseAND(col("mark")).eqNullSafe(col("mark"))
    for key_columns in keys:
        probed = flagged.select("*", *_bloom_word_and_mask(key_columns)).join(
            broadcast(bloom_filter), "word", "left"
        )
        flagged = probed.select(
            *df.columns, (col("caught") | might_contain).alias("caught")
        )
    return flagged.filter("caught").drop("caught"), flagged.filter("NOT caught").drop(
        "caught"
    )


def _bloom_word_and_mask(key_columns: Sequence[str]) -> tuple[Column, Column]:
    """Return a key's Bloom filter word index (``word``) and its three-bit mask within that word (``mark``)."""
    key_hash = xxhash64(*key_columns)
    bit_positions = (
        shiftrightunsigned(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (46, 52, 58)
    )
    bits = (
        call_function("shiftleft", lit(1).cast("bigint"), position)
        for position in bit_positions
    )
    return pmod(key_hash, lit(SIEVE_WORDS)).alias("word"), reduce(
        lambda a, b: a.bitwiseOR(b), bits
    ).alias("mark")


def as_scalar_subquery(summary: DataFrame) -> Column:
    """Convert a DataFrame of at most one row to a struct column for use in any other DataFrame; null if it is empty.

    It runs once, as a scalar subquery, so no join is needed to compare rows with a total.
    """
    return summary.select(struct("*")).scalar()


def repartition_by_key(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Hash-partition by key across all cores, ahead of a step that is expensive per row.

    AQE coalesces partitions by byte size, which would leave such a step with only a few tasks.
    """
    return df.repartition(_task_count(df), *keys)


def repartition_by_range(df: DataFrame, *sort_columns: str) -> DataFrame:
    """Repartition like ``repartition_by_key``, but into equally sized ranges.

    Each partition holds few values of the first column, and a hot key spans many partitions.
    Rows are counted eagerly, so that a larger table gets more partitions instead of larger ones.
    """
    return df.repartitionByRange(
        max(_task_count(df), math.ceil(df.count() / ROWS_PER_RANGE)), *sort_columns
    )


def repartition_for_write(df: DataFrame, row_count: int) -> DataFrame:
    """Repartition shuffle output of about ``row_count`` narrow rows to avoid writing small files.

    A small result would produce a tiny file per shuffle partition, which costs more than an extra
    shuffle. The upstream stage keeps its parallelism, and a result that fills its files is not repartitioned.
    """
    num_files = max(
        df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(row_count / ROWS_PER_FILE),
    )
    return df.repartition(num_files) if 2 * num_files <= _task_count(df) else df


def _task_count(df: DataFrame) -> int:
    spark = df.sparkSession
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
