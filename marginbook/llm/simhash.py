"""Near-duplicate document detection using SimHash fingerprints and BK-tree search.

Two fingerprints within Hamming distance ``d`` match on at least one of ``d + 1`` bit blocks.
Distinct fingerprints are therefore sharded by each block, and a shard's trees are joined only to
that shard's probes instead of the whole corpus. This holds for any partition of the bits, so shards
skewed by near-duplicates can be resharded on different blocks without missing any matches.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    lit,
    pmod,
    posexplode,
    size,
    struct,
    xxhash64,
)

from marginbook.llm import arrays, bk_tree
from marginbook.llm.rows import (
    column,
    row_digest,
    exclude_rows_by_digest,
    wrap_rows_in_struct,
)
from marginbook.llm.words import Words, make_text_udf
from marginbook.operators.components import connected_components
from marginbook.operators.joins import (
    repartition_for_write,
    lookup_join,
    repartition_by_key,
)
from marginbook.sources.scratch import Store, interim_tables, materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SHINGLE_SEED = 42
MAX_TREE_NODES = 16_384
# Average shard size as a fraction of tree capacity, so only clusters of similar fingerprints overflow a tree.
EXPECTED_FILL_RATIO = 1 / 16
BROADCAST_BYTES = 4 << 20
NODE_BYTES = 16
BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


class _Sharding(NamedTuple):
    """Shard assignments, with the row and pair counts of the shards that exceed tree capacity."""

    placed: DataFrame
    crowded_rows: int
    crowded_pairs: float


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit SimHash of the full text as a long.

    A bit is set if it is set in more than half of the XXH64 shingle hashes, counting duplicates.
    A shingle is consecutive words joined by single spaces, with A-Z lowercased. A text shorter
    than one shingle is treated as a single shingle. Null texts and texts with no words hash to 0.
    """
    return make_text_udf(
        partial(_compute_fingerprints, shingle_words=shingle_words), "long"
    )(text)


def near_duplicate_groups(
    documents: DataFrame,
    max_distance: int = MAX_DISTANCE,
    shingle_words: int = SHINGLE_WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id, ``fingerprint`` and ``component_id`` of each input row.

    Fingerprints within ``max_distance`` bits are connected, and ``component_id`` is the minimum id
    in the connected component. Null and empty texts share fingerprint 0 and therefore one group.
    Long texts are not truncated, so memory use scales with text length. Duplicate rows are preserved.
    Null ids are ignored when choosing ``component_id``, which is null if a group has only null ids.
    Other columns are not read, and empty input produces an empty result.
    """
    fingerprint_col = fingerprint(column(text_column), shingle_words).alias(
        "fingerprint"
    )
    members = _with_components(
        documents.select(column(id_column).alias("id"), fingerprint_col), max_distance
    )
    min_ids = members.groupBy("component").agg(F.min("id").alias("component_id"))
    return lookup_join(members, min_ids, ["component"]).select(
        col("id").alias(id_column), "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    max_distance: int = MAX_DISTANCE,
    shingle_words: int = SHINGLE_WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row per group from ``near_duplicate_groups``, with all columns unchanged.

    The row with the smallest id is kept. Null ids sort last, and ties are broken by row digest.
    """
    fingerprint_col = fingerprint(column(text_column), shingle_words)
    rows = wrap_rows_in_struct(
        documents,
        id=column(id_column),
        digest=row_digest(documents),
        fingerprint=fingerprint_col,
    )
    members = _with_components(rows.drop("row"), max_distance)
    canonical_digest = F.min(struct(col("id").isNull(), "id", "digest"))[
        "digest"
    ].alias("digest")
    canonical_rows = (
        members.groupBy("component")
        .agg(canonical_digest)
        .select("digest", lit(True).alias("stays"))
    )
    digest_counts = (
        members.groupBy("digest").count().join(canonical_rows, "digest", "left")
    )
    digests_to_drop = materialize(digest_counts.filter("stays IS NULL OR count > 1"))
    deduplicated = exclude_rows_by_digest(documents, digests_to_drop)
    # Exact duplicates share a digest, so every copy was dropped. Restore one copy of each canonical row.
    if not (digests_to_restore := digests_to_drop.filter("stays")).isEmpty():
        deduplicated = deduplicated.union(
            rows.join(digests_to_restore, "digest", "left_semi")
            .dropDuplicates(["digest"])
            .select("row.*")
        )
    return deduplicated


def fingerprint_components(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    tree_nodes: int = MAX_TREE_NODES,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return the ``component`` of each ``fingerprint`` within ``max_distance`` bits of another.

    The trees are broadcast if their estimated total size is at most ``broadcast_bytes``. Otherwise,
    a shuffle join sends each tree to the tasks that probe it. Both strategies give the same result.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("the distance must be between 0 and 63 bits")
    with interim_tables(fingerprints.sparkSession) as store:
        distinct_fingerprints = store(
            repartition_for_write(
                fingerprints.select("fingerprint").distinct(), fingerprints.count()
            )
        )
        trees = store(
            _build_trees(
                assign_trees(distinct_fingerprints, max_distance + 1, tree_nodes, store)
            )
        )
        node_count = trees.agg(F.sum(size("nodes"))).first()[0] or 0

        # Each fingerprint probes its own tree and earlier trees in its shard, so each pair of trees is compared once.
        probes = trees.selectExpr(
            "shard", "explode(sequence(0, tree)) AS tree", "nodes AS probes"
        )
        if node_count * NODE_BYTES <= broadcast_bytes:
            trees = broadcast(trees)
        probes_with_trees = repartition_by_key(probes, "shard", "tree").join(
            trees, ["shard", "tree"]
        )
        edges = probes_with_trees.mapInArrow(
            partial(_find_spanning_edges, radius=max_distance),
            "node long, neighbour long",
        )
        return connected_components(edges, node_count).withColumnRenamed(
            "node", "fingerprint"
        )


def assign_trees(
    fingerprints: DataFrame, num_blocks: int, tree_nodes: int, store: Store
) -> DataFrame:
    """Assign each ``fingerprint`` of a materialized table to its shards and a zero-based ``tree`` in each ``shard``.

    Trees within a shard are compared pairwise, so cost is quadratic in shard size. Oversized shards are
    resharded while that at least halves their pair count; any that remain are split into multiple trees.
    """
    completed_levels = []
    sharding = _assign_shards(
        fingerprints.withColumn("agreed", lit(0)),
        fingerprints.count(),
        _build_block_masks(num_blocks, 0),
        tree_nodes,
        store,
    )
    while sharding.crowded_rows:
        skewed_rows = store(
            sharding.placed.filter("crowd IS NOT NULL").select("fingerprint", "agreed")
        )
        resharded = _assign_shards(
            skewed_rows,
            sharding.crowded_rows,
            _build_block_masks(num_blocks, len(completed_levels) + 1),
            tree_nodes,
            store,
        )
        if 2 * resharded.crowded_pairs > sharding.crowded_pairs:
            break
        completed_levels.append(sharding.placed.filter("crowd IS NULL"))
        sharding = resharded
    tree_id = pmod(
        xxhash64("fingerprint"), coalesce(ceil(col("crowd") / tree_nodes), lit(1))
    )
    return reduce(DataFrame.union, completed_levels, sharding.placed).select(
        "fingerprint", "shard", tree_id.alias("tree")
    )


def _with_components(df: DataFrame, max_distance: int) -> DataFrame:
    df = materialize(df)
    labelled = lookup_join(
        df, fingerprint_components(df, max_distance), ["fingerprint"]
    )
    return labelled.withColumn("component", coalesce("component", "fingerprint"))


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = Words(texts)
    data, offsets = words.spaced()
    shingle_counts = np.maximum(
        words.counts - shingle_words + 1, np.minimum(words.counts, 1)
    )
    starts = arrays.concat_ranges(words.bounds[:-1], shingle_counts)
    text_idx = words.owner[starts]
    ends = np.minimum(starts + shingle_words, words.bounds[text_idx + 1])
    hashes = arrays.hash_spans(
        data.tobytes().lower(), offsets[starts], offsets[ends] - 1, SHINGLE_SEED
    )

    # A histogram per hash byte takes 8 passes, compared with 64 for counting each bit separately.
    bit_counts = [
        np.bincount(text_idx * 256 + byte, minlength=len(texts) * 256).reshape(-1, 256)
        @ BYTE_TO_BITS
        for byte in hashes.astype("<u8").view(np.uint8).reshape(-1, 8).T
    ]
    majority_bits = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return pa.array(
        np.packbits(majority_bits, axis=1, bitorder="little").view("<i8").ravel()
    )


def _build_block_masks(num_blocks: int, level: int) -> list[int]:
    """Return masks that split the 64 bits into near-equal blocks, using a different split per level."""
    bits = 1 << np.random.default_rng(level).permutation(64)
    return [
        int(np.bitwise_or.reduce(block)) for block in np.array_split(bits, num_blocks)
    ]


def _assign_shards(
    df: DataFrame, row_count: int, masks: list[int], tree_nodes: int, store: Store
) -> _Sharding:
    """Assign each row to one shard per block. ``crowd`` holds the shard size if it exceeds tree capacity.

    ``agreed`` is a cumulative hash of the block masks applied to a row so far and its bits under those masks.
    """
    block_hashes = (
        xxhash64("agreed", lit(mask), col("fingerprint").bitwiseAND(mask))
        for mask in masks
    )
    assignments = df.select(
        "fingerprint", posexplode(array(*block_hashes)).alias("block", "agreed")
    )
    shards_per_block = max(1, math.ceil(row_count / (EXPECTED_FILL_RATIO * tree_nodes)))
    assignments = assignments.withColumn(
        "shard", xxhash64(lit(masks), "block", pmod("agreed", lit(shards_per_block)))
    )
    skewed_shards = store(
        assignments.groupBy("shard")
        .agg(count("*").alias("crowd"))
        .filter(col("crowd") > tree_nodes)
    )
    skewed_row_count, skewed_pair_count = skewed_shards.agg(
        F.sum("crowd"), F.sum(F.pow("crowd", 2))
    ).first()
    return _Sharding(
        lookup_join(assignments, skewed_shards, ["shard"]),
        skewed_row_count or 0,
        skewed_pair_count or 0.0,
    )


def _build_trees(assignments: DataFrame) -> DataFrame:
    """Build the BK-trees, returning one row per tree: ``shard``, ``tree``, ``nodes`` and ``edges``."""

    def build_partition_trees(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_idx, members in enumerate(batch["members"]):
                fingerprints = members.values.to_numpy().view(np.uint64)
                nodes, edges = bk_tree.build_tree(
                    fingerprints[np.argsort(arrays.mix64(fingerprints))]
                )
                tree_row = batch.select(["shard", "tree"])[row_idx : row_idx + 1]
                yield tree_row.append_column(
                    "nodes", [nodes.view(np.int64)]
                ).append_column("edges", [edges])

    tree_members = assignments.groupBy("shard", "tree").agg(
        collect_set("fingerprint").alias("members")
    )
    return tree_members.mapInArrow(
        build_partition_trees,
        "shard long, tree long, nodes array<long>, edges array<long>",
    )


def _find_spanning_edges(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Search each tree with its probes and emit at most one edge per fingerprint.

    A cluster of near-duplicates produces many redundant matches. Linking each fingerprint to the
    minimum of its component gives the same connectivity as emitting every match.
    """
    for batch in batches:
        for row_idx in range(len(batch)):
            nodes, edges, probes = (
                batch[name][row_idx].values.to_numpy()
                for name in ("nodes", "edges", "probes")
            )
            members, member_idx = np.unique(
                np.concatenate([probes, nodes]), return_inverse=True
            )
            roots = np.arange(len(members))
            for probe_idx, node_idx in bk_tree.search(
                nodes.view(np.uint64), edges, probes.view(np.uint64), radius
            ):
                _union_components(
                    roots, member_idx[probe_idx], member_idx[len(probes) + node_idx]
                )
            non_root_mask = roots != np.arange(len(members))
            if non_root_mask.any():
                yield pa.record_batch(
                    {
                        "node": members[non_root_mask],
                        "neighbour": members[roots[non_root_mask]],
                    }
                )


def _union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the given pairs in place, so ``roots`` maps each member to the minimum of its component."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]
