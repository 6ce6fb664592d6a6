"""Tests that shards contain each row once, in a uniformly random order determined only by the data and seed."""

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
from xxhash import xxh64_intdigest

from marginbook.llm import queries
from marginbook.llm.sharding import fisher_yates, write_shards
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_document_rows,
    sort_rows,
    prose,
    table,
    with_conflicting_columns,
)


def assert_balanced_and_contiguous(assignments: list[tuple], num_shards: int) -> None:
    shard_sizes = Counter(shard for shard, _ in assignments)
    assert sorted(assignments) == [
        (shard, slot)
        for shard in range(num_shards)
        for slot in range(shard_sizes[shard])
    ]
    assert (
        max(shard_sizes.values())
        - min(shard_sizes[shard] for shard in range(num_shards))
        <= 1
    )


def test_every_permutation_is_equally_likely():
    rng = np.random.default_rng(1)
    counts = Counter(tuple(fisher_yates(4, rng)) for _ in range(12_000))
    assert (
        len(counts) == 24 and 420 < min(counts.values()) and max(counts.values()) < 580
    )


def test_order_matches_reference_bucketed_shuffle(spark, tmp_path):
    def chained_hash(*fields: tuple[int, int]) -> int:
        state = 42
        for value, width in fields:
            state = xxh64_intdigest(value.to_bytes(width, "little", signed=True), state)
        return state - (state >> 63 << 64)

    ids, seed = range(500), 3
    buckets = [
        []
        for _ in range(math.ceil(sum(64 + len(str(row_id)) for row_id in ids) / 5_000))
    ]
    for row_id in ids:
        high, low = (chained_hash((half, 4), (0, 4), (row_id, 8)) for half in (0, 1))
        buckets[
            chained_hash((seed, 4), (high, 8), (low, 8), (0, 8)) % len(buckets)
        ].append((high, low, row_id))
    expected_order = []
    for bucket_id, bucket in enumerate(map(sorted, buckets)):
        swap_indices = np.random.default_rng([seed, bucket_id]).integers(
            np.arange(len(bucket)), len(bucket)
        )
        for i, j in enumerate(swap_indices):
            bucket[i], bucket[j] = bucket[j], bucket[i]
        expected_order += [row_id for *_, row_id in bucket]
    sharded_df = write_shards(
        spark.range(500), str(tmp_path / "shards"), 4, seed, bucket_bytes=5_000
    )
    assert sort_rows(sharded_df) == sort_rows(
        (row_id, *divmod(i, 125)) for i, row_id in enumerate(expected_order)
    )


def test_multi_bucket_shuffle_is_random_and_independent_of_partitioning(
    spark, tmp_path
):
    input_df = spark.range(3_001)
    baseline, repartitioned, reseeded = (
        sort_rows(
            write_shards(df, str(tmp_path / str(run)), 7, seed, bucket_bytes=20_000)
        )
        for run, (df, seed) in enumerate(
            [(input_df, 1), (input_df.repartition(5), 1), (input_df, 2)]
        )
    )
    assert baseline == repartitioned != reseeded
    assert sorted(row[0] for row in baseline) == list(range(3_001))
    assert_balanced_and_contiguous([row[1:] for row in baseline], 7)
    shuffled_ids = [row[0] for row in sorted(baseline, key=lambda row: row[1:])]
    assert abs(np.corrcoef(shuffled_ids, range(3_001))[0, 1]) < 0.06
    assert abs(np.corrcoef(shuffled_ids[1:], shuffled_ids[:-1])[0, 1]) < 0.06

    files = sorted((tmp_path / "0" / "shard=3").glob("part-*"))
    slots = [slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()]
    assert len(files) > 1 and slots == list(range(len(slots)))


def test_duplicate_rows_are_distributed_evenly_across_shards(spark, tmp_path):
    skewed_df = spark.range(3_000).selectExpr("if(id < 1000, NULL, id) AS key")
    sharded_rows = write_shards(
        skewed_df, str(tmp_path / "shards"), 4, bucket_bytes=20_000
    ).collect()
    assert_balanced_and_contiguous([row[1:] for row in sharded_rows], 4)
    duplicates_per_shard = Counter(row.shard for row in sharded_rows if row.key is None)
    assert duplicates_per_shard.total() == 1_000 and all(
        200 < count < 300 for count in duplicates_per_shard.values()
    )


def test_preserves_edge_case_rows_and_conflicting_columns(spark, tmp_path):
    input_df = with_conflicting_columns(
        table(spark, "documents", [*make_document_rows(EDGE_CASE_TEXTS) * 2, ()])
    )
    sharded_df = write_shards(
        input_df.selectExpr("*", "'old' AS slot"), str(tmp_path / "shards"), 30
    )
    assert sharded_df.columns == [*input_df.columns, "shard", "slot"]
    assert sort_rows(sharded_df.drop("shard", "slot")) == sort_rows(input_df)
    assert_balanced_and_contiguous(sort_rows(sharded_df.select("shard", "slot")), 30)


def test_shuffled_shards_query_describes_shard_contents(spark, corpus):
    texts = [*EDGE_CASE_TEXTS, prose(200_000, "long")]
    actual = queries.shuffled_shards(
        spark, corpus(documents=make_document_rows(texts))
    ).collect()
    contents = enumerate((text or "").encode() for text in texts)
    expected = [
        (doc_id, len(content) + 1, zlib.crc32(content), "rows", None)
        for doc_id, content in contents
    ]
    assert sorted(row[:4] + row[6:] for row in actual) == expected
    assert_balanced_and_contiguous([row[4:6] for row in actual], 8)
    assert queries.shuffled_shards(spark, corpus()).isEmpty()
