"""Shuffle a table into training shards with a two-pass external shuffle.

The first pass partitions rows by a seeded hash into buckets that each fit in a task's memory. The
second loads one bucket per task, permutes it with Fisher-Yates and writes it. The concatenated buckets
form a uniformly random permutation of the table, which is split into shards without a global sort.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from marginbook.llm import arrays
from marginbook.llm.rows import column, repeat_rows, row_digest, wrap_rows_in_struct
from marginbook.sources.scratch import interim_tables
from marginbook.sources.sinks import write_table

BUCKET_BYTES = 48 << 20
ROW_OVERHEAD_BYTES = 64
OUTPUT_BATCH_BYTES = 4 << 20


def write_shards(
    df: DataFrame,
    path: str,
    n_shards: int,
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Write all rows in random order to ``path/shard=N`` as Parquet, and return them as read back.

    Adds ``shard`` and ``slot``, a contiguous zero-based index within the shard, replacing any existing
    columns of those names. Shard row counts differ by at most one, and reading a shard's files in
    name order yields its rows in slot order. The order depends on the rows, ``seed`` and
    ``bucket_bytes``, not on the input partitioning, so a retried task writes the same rows.

    Rows with nulls, empty or very long texts are treated like any other. Duplicate rows are all
    preserved, each in its own slot. Empty input produces no shards. A task needs about three times
    ``bucket_bytes`` of memory, and the driver holds one count per bucket.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    rows = wrap_rows_in_struct(df, digest=row_digest(df), bytes=_estimate_row_bytes(df))
    with interim_tables(df.sparkSession) as store:
        digest_stats = store(
            rows.groupBy("digest").agg(
                count("*").alias("copies"), F.sum("bytes").alias("bytes")
            )
        )
        n_buckets = max(
            1,
            math.ceil(
                (digest_stats.agg(F.sum("bytes")).first()[0] or 0) / bucket_bytes
            ),
        )
        bucket = (
            pmod(xxhash64(lit(seed), "digest", "copy_no"), lit(n_buckets))
            .cast("int")
            .alias("bucket")
        )

        # Duplicate rows hash to the same bucket. Where that would cause skew, salt them with a copy number.
        is_skewed = (col("copies") > 1) & (col("bytes") > bucket_bytes // 1024)
        skewed_digests = store(
            digest_stats.filter(is_skewed).select("digest", "copies")
        )
        default_salt = lit(0).cast("long").alias("copy_no")
        key_counts = digest_stats.filter(~is_skewed).select(
            "digest", default_salt, "copies"
        )
        keyed_rows = rows.select("row", "digest", default_salt)
        if not skewed_digests.isEmpty():
            key_counts = key_counts.union(
                repeat_rows(skewed_digests, "copies").select(
                    "digest", "copy_no", lit(1)
                )
            )
            deduplicated = rows.join(skewed_digests, "digest").dropDuplicates(
                ["digest"]
            )
            salted_rows = repeat_rows(deduplicated, "copies").select(keyed_rows.columns)
            keyed_rows = keyed_rows.join(
                skewed_digests, "digest", "left_anti"
            ).unionByName(salted_rows)

        bucket_sizes = (
            key_counts.groupBy(bucket).agg(F.sum("copies").alias("size")).toArrow()
        )
        counts = np.zeros(n_buckets, np.int64)
        counts[bucket_sizes["bucket"].to_numpy()] = bucket_sizes["size"].to_numpy()
        bucketed = keyed_rows.select("row", "digest.*", bucket).repartitionById(
            n_buckets, "bucket"
        )
        return write_table(
            _shuffle_buckets(
                bucketed, arrays.lengths_to_offsets(counts), n_shards, seed
            ),
            path,
            "shard",
        )


def fisher_yates(size: int, rng: np.random.Generator) -> np.ndarray:
    """Return a uniformly random permutation of ``range(size)`` using the Fisher-Yates shuffle."""
    order = list(range(size))
    for i, j in enumerate(rng.integers(np.arange(size), size).tolist()):
        order[i], order[j] = order[j], order[i]
    return np.array(order, np.int64)


def _estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate the in-memory size of each row in bytes."""
    sizes = (
        coalesce(octet_length(column(name).cast("string")), lit(0))
        for name in df.columns
    )
    return sum(sizes, lit(ROW_OVERHEAD_BYTES).cast("long"))


def _shuffle_buckets(
    bucketed: DataFrame, bucket_starts: np.ndarray, n_shards: int, seed: int
) -> DataFrame:
    """Permute each partition, which holds one bucket, and assign every row a shard and slot."""
    n_rows = int(bucket_starts[-1])
    shard_starts = np.array(
        [-(-n_rows * shard // n_shards) for shard in range(n_shards)], np.int64
    )

    def shuffle_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if not (buffered_batches := list(batches)):
            return
        bucket = pa.concat_batches(buffered_batches)
        buffered_batches.clear()
        bucket_id = bucket["bucket"][0].as_py()
        # Input order is nondeterministic, so sort by digest before permuting.
        digest_order = np.lexsort((bucket["low"].to_numpy(), bucket["high"].to_numpy()))
        order = digest_order[
            fisher_yates(
                len(bucket), np.random.default_rng([seed % (1 << 64), bucket_id])
            )
        ]
        positions = bucket_starts[bucket_id] + np.arange(len(bucket))
        shard = np.searchsorted(shard_starts, positions, "right") - 1
        assignments = {
            "shard": shard.astype(np.int32),
            "slot": positions - shard_starts[shard],
        }
        for chunk in np.array_split(
            np.arange(len(bucket)),
            min(len(bucket), 1 + bucket.nbytes // OUTPUT_BATCH_BYTES),
        ):
            yield pa.record_batch(
                {
                    "row": bucket["row"].take(order[chunk]),
                    **{k: v[chunk] for k, v in assignments.items()},
                }
            )

    schema = bucketed.select("row").schema.add("shard", "integer").add("slot", "long")
    data_columns = [
        name
        for name in schema["row"].dataType.names
        if name.lower() not in ("shard", "slot")
    ]
    sharded = bucketed.mapInArrow(shuffle_partition, schema).sortWithinPartitions(
        "shard", "slot"
    )
    return sharded.select(
        *(col("row")[name].alias(name) for name in data_columns), "shard", "slot"
    )
