"""Train a random forest for one small group in a Spark task. Bins and bootstrap samples come from ``group_forests``."""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Trees are trained in batches sized to keep each array within this many elements.
MAX_CELLS_PER_BATCH = 2**19


def predict_group(table: pa.Table, max_depth: int) -> pa.Table:
    """Return the rows with a null ``price``, adding the mean of their leaf predictions as ``estimate``.

    Each input row holds its binned features in ``bins`` and its per-tree bootstrap counts in ``weights``.
    """
    bins, weights = (
        table[name].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
        for name in ("bins", "weights")
    )
    is_unpriced = table["price"].is_null().to_numpy()
    prices = table["price"].fill_null(0.0).to_numpy()
    cells_per_tree = bins.shape[1] * max(
        len(table), min(int(is_unpriced.sum()), 2**max_depth) * (int(bins.max()) + 1)
    )
    batch_size = max(1, MAX_CELLS_PER_BATCH // cells_per_tree)
    batches = (
        weights[:, start : start + batch_size]
        for start in range(0, weights.shape[1], batch_size)
    )
    sums, counts = sum(
        _sum_leaf_predictions(bins, prices, is_unpriced, batch, max_depth)
        for batch in batches
    )[:, is_unpriced]
    estimates = pa.array(sums / np.maximum(counts, 1), mask=counts == 0)
    return (
        table.drop_columns(["weights", "price"])
        .filter(is_unpriced)
        .append_column("estimate", estimates)
    )


def _sum_leaf_predictions(
    bins: np.ndarray,
    prices: np.ndarray,
    is_unpriced: np.ndarray,
    weights: np.ndarray,
    max_depth: int,
) -> np.ndarray:
    """Return the sum and count of leaf predictions per row. Only nodes containing an unpriced row are split."""
    row, node = np.nonzero((weights > 0) | is_unpriced[:, None])
    weight = np.where(is_unpriced[row], 0.0, weights[row, node])
    for _ in range(max_depth):
        feature, threshold_bin = _find_best_splits(
            node, bins[row], weight, weight * prices[row]
        )
        node = node * 2 + (bins[row, feature[node]] > threshold_bin[node])
        has_unpriced = np.bincount(node, is_unpriced[row]) > 0
        is_active = has_unpriced[node]
        row, weight, node = (
            row[is_active],
            weight[is_active],
            has_unpriced.cumsum()[node[is_active]] - 1,
        )
    counts = np.bincount(node, weight)
    sums = np.bincount(node, weight * prices[row])
    return np.array(
        [
            np.bincount(row, leaf_values[node], len(bins))
            for leaf_values in (sums / np.maximum(counts, 1), counts > 0)
        ]
    )


def _find_best_splits(
    node: np.ndarray, bins: np.ndarray, weight: np.ndarray, weighted_price: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each node's best split as a feature and a threshold bin (the last bin of the left child).

    Ties go to the first feature and its last bin, so a node with no valid split sends all its rows left.
    """
    shape = num_nodes, num_features, num_bins = (
        node.max() + 1,
        bins.shape[1],
        bins.max() + 1,
    )
    histogram_indices = (
        (node[:, None] * num_features + np.arange(num_features)) * num_bins + bins
    ).ravel()
    left_weight, left_sum = (
        np.bincount(histogram_indices, values.repeat(num_features), np.prod(shape))
        .reshape(shape)
        .cumsum(axis=2)
        for values in (weight, weighted_price)
    )
    right_weight = left_weight[..., -1:] - left_weight
    right_sum = left_sum[..., -1:] - left_sum
    mean_diff = left_sum / np.maximum(left_weight, 1) - right_sum / np.maximum(
        right_weight, 1
    )
    # Cast to float32 so that rounding error from the summation order does not break ties between splits.
    gain = (mean_diff * mean_diff * left_weight * right_weight).astype(np.float32)
    gain[(left_weight == 0) | (right_weight == 0)] = -1
    feature, reversed_bin = np.divmod(
        gain[..., ::-1].reshape(num_nodes, -1).argmax(axis=1), num_bins
    )
    return feature, num_bins - 1 - reversed_bin
