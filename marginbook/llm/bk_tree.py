"""BK-trees over 64-bit fingerprints (Burkhard and Keller, 1973), stored as two flat arrays.

A node has at most one child per Hamming distance, and that child's whole subtree is at the same
distance from the node. ``nodes`` holds the fingerprints in level order, root first. ``edges[i]``
points to ``nodes[i + 1]`` and is encoded as ``parent * NUM_DISTANCES + distance``, so the edges are
sorted, and a node's children within a distance range are contiguous.
"""

from collections.abc import Iterator

import numpy as np

from marginbook.llm import arrays

NUM_DISTANCES = 65
PROBE_BATCH_SIZE = 512


def build_tree(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the nodes and edges of a BK-tree, equivalent to inserting the unsigned fingerprints in order.

    Insertion is vectorized by level: the first fingerprint to reach an unused edge becomes its child node.
    """
    nodes = fingerprints[:1]
    edges = np.empty(0, np.int64)
    pending = fingerprints[1:]
    parent_idx = np.zeros(len(fingerprints) - 1, np.int64)
    while len(pending):
        edge_keys = parent_idx * NUM_DISTANCES + np.bitwise_count(
            pending ^ nodes[parent_idx]
        )
        new_edges, first_idx, edge_idx = np.unique(
            edge_keys, return_index=True, return_inverse=True
        )
        parent_idx = np.delete(len(nodes) + edge_idx, first_idx)
        nodes = np.concatenate([nodes, pending[first_idx]])
        edges = np.concatenate([edges, new_edges])
        pending = np.delete(pending, first_idx)
    return nodes, edges


def search(
    nodes: np.ndarray, edges: np.ndarray, probes: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the probe and node indexes of pairs within Hamming distance ``radius``, one probe batch at a time.

    By the triangle inequality, a probe at distance ``d`` from a node can only match in the subtrees
    under edges ``d - radius`` to ``d + radius``, so all other edges are pruned.
    """
    for batch_start in range(0, len(probes), PROBE_BATCH_SIZE):
        probe_idx = np.arange(
            batch_start, min(batch_start + PROBE_BATCH_SIZE, len(probes))
        )
        node_idx = np.zeros(len(probe_idx), np.int64)
        matches = []
        while len(probe_idx):
            distance = np.bitwise_count(probes[probe_idx] ^ nodes[node_idx]).astype(
                np.int64
            )
            matches.append(np.stack([probe_idx, node_idx])[:, distance <= radius])
            low = np.searchsorted(
                edges, node_idx * NUM_DISTANCES + np.maximum(distance - radius, 0)
            )
            high = np.searchsorted(
                edges,
                node_idx * NUM_DISTANCES
                + np.minimum(distance + radius + 1, NUM_DISTANCES),
            )
            probe_idx = np.repeat(probe_idx, high - low)
            node_idx = arrays.concat_ranges(low + 1, high - low)
        yield tuple(np.concatenate(matches, axis=1))
