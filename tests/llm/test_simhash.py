"""Tests for SimHash fingerprints and near-duplicate groups against brute-force pairwise comparison."""

import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import xxhash

from marginbook.llm import bk_tree, queries, simhash
from marginbook.sources.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_document_rows,
    sort_rows,
    prose,
    table,
    with_conflicting_columns,
    words_of,
)


def reference_fingerprint(text: str | None) -> int:
    words = [word.encode().lower() for word in words_of(text)]
    shingles = [
        b" ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_groups(fingerprints: set[int], max_distance: int) -> list[set[int]]:
    groups, unvisited = [], set(fingerprints)
    while unvisited:
        group = [unvisited.pop()]
        for member in group:
            neighbors = {
                other
                for other in unvisited
                if (other ^ member).bit_count() <= max_distance
            }
            unvisited -= neighbors
            group.extend(neighbors)
        groups.append(set(group))
    return groups


def make_near_duplicate_fingerprints(count: int) -> list[int]:
    """Generate chains and dense clusters of fingerprints by flipping bits in earlier ones."""
    rng = random.Random(3)
    fingerprints = [0, 2**64 - 1]
    while len(fingerprints) < count:
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.choice([1, 2, 2, 3, 4, 30]))
        )
        fingerprints.append(
            rng.choice(fingerprints[-3:] + fingerprints[:2]) ^ flip_mask
        )
    return list(dict.fromkeys(fingerprints))


@pytest.mark.parametrize("radius", [0, 2, 5])
def test_bk_tree_finds_exactly_the_nodes_within_radius(radius):
    fingerprints = np.array(make_near_duplicate_fingerprints(1_500), np.uint64)
    nodes, edges = bk_tree.build_tree(fingerprints[::2])
    parents, distances = np.divmod(edges, bk_tree.NUM_DISTANCES)
    assert (np.bitwise_count(nodes[1:] ^ nodes[parents]) == distances).all() and (
        np.diff(edges) > 0
    ).all()
    actual = sorted(
        pair
        for probes, matches in bk_tree.search(nodes, edges, fingerprints, radius)
        for pair in zip(probes, matches)
    )
    assert actual == list(
        zip(*np.nonzero(np.bitwise_count(fingerprints[:, None] ^ nodes) <= radius))
    )


@pytest.mark.parametrize(
    "distance, tree_nodes, broadcast_bytes", [(2, 64, 0), (3, 4_096, 1 << 20)]
)
def test_connected_components_match_reference_across_shards_and_trees(
    spark, distance, tree_nodes, broadcast_bytes
):
    fingerprints = make_near_duplicate_fingerprints(700)
    signed_df = spark.createDataFrame(
        pa.table({"fingerprint": np.array(fingerprints * 2, np.uint64).view(np.int64)})
    )
    actual = {}
    components_df = simhash.fingerprint_components(
        signed_df, distance, tree_nodes, broadcast_bytes
    )
    for fingerprint, component in components_df.collect():
        actual.setdefault(component, set()).add(fingerprint % 2**64)
    expected = [
        group
        for group in reference_groups(set(fingerprints), distance)
        if len(group) > 1
    ]
    assert sorted(map(sorted, actual.values())) == sorted(map(sorted, expected))


def test_dense_cluster_is_resharded_and_near_duplicates_stay_colocated(spark):
    rng = random.Random(5)
    cluster = np.unique(
        np.array(
            [sum(1 << bit for bit in rng.sample(range(64), 4)) for _ in range(3_000)],
            np.uint64,
        )
    )
    distinct_df = spark.createDataFrame(
        pa.table({"fingerprint": cluster.view(np.int64)})
    )
    assignments = simhash.assign_trees(distinct_df, 3, 100, materialize).collect()
    assert max(Counter(row.shard for row in assignments).values()) <= 100 and {
        row.tree for row in assignments
    } == {0}

    shards = defaultdict(set)
    for row in assignments:
        shards[row.fingerprint % 2**64].add(row.shard)
    near_pairs = cluster[
        np.argwhere(np.triu(np.bitwise_count(cluster[:, None] ^ cluster) <= 2, 1))
    ].tolist()
    assert len(near_pairs) > 1_000 and all(
        shards[left] & shards[right] for left, right in near_pairs
    )


def test_uses_multiple_trees_when_resharding_cannot_reduce_skew(spark):
    distinct_df = spark.range(63).selectExpr("shiftleft(1L, int(id)) AS fingerprint")
    assignments = simhash.assign_trees(distinct_df, 3, 8, materialize).collect()
    assert len(assignments) == 3 * 63 and max(row.tree for row in assignments) >= 4


def test_groups_match_reference_on_sample_and_edge_cases(spark, sample, corpus):
    texts = [
        *pq.read_table(f"{sample}/documents.parquet")["text"].to_pylist(),
        *EDGE_CASE_TEXTS,
        prose(60_000, "long"),
    ]
    texts += [
        f"{prose(1_000, 'copied')} {prose(suffix_length, suffix_length)}"
        for suffix_length in range(30)
    ]
    fingerprints = [reference_fingerprint(text) for text in texts]
    min_doc_ids = {
        member: min(map(fingerprints.index, group))
        for group in reference_groups(set(fingerprints), 2)
        for member in group
    }
    assert len(set(min_doc_ids.values())) < len(min_doc_ids)
    assert sort_rows(
        queries.simhash_groups(spark, corpus(documents=make_document_rows(texts)))
    ) == sort_rows(
        (doc_id, f"{fingerprint:016x}", min_doc_ids[fingerprint])
        for doc_id, fingerprint in enumerate(fingerprints)
    )


def test_deduplication_keeps_one_row_per_group(spark):
    long_text = prose(3_000, 1)
    short_text = prose(80, 2)
    unrelated_text = prose(80, 3)
    expected = [
        (2, long_text + " added"),
        (4, short_text.upper().replace("É", "é").replace("Ü", "ü")),
        (6, None),
        (None, unrelated_text),
    ]
    duplicates = [
        (3, long_text),
        (None, long_text),
        (5, short_text),
        (7, ""),
        expected[1],
        expected[3],
    ]
    result_df = simhash.drop_near_duplicates(
        with_conflicting_columns(table(spark, "documents", duplicates + expected))
    )
    assert sort_rows(result_df) == sort_rows(
        with_conflicting_columns(table(spark, "documents", expected))
    )


def test_empty_table_has_no_groups(spark, corpus):
    assert queries.simhash_groups(spark, corpus()).isEmpty()
