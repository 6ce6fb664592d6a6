"""Train one random forest per group of projects, all in a single job.

Spark ML's random forest trains one model per job, which is too slow when each of thousands of
workbooks needs its own. Here, feature binning and bootstrap sampling run for all groups together.
A small group's rows are then shuffled once, to a task that trains its trees. In a large group,
each project is exploded to one row per tree, and each pass over those rows finds the best split
for every node at one depth. The rows are pre-aggregated by bin before the shuffle, so a group can
be any size. Both paths produce the same trees.
"""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from marginbook.operators.joins import lookup_join, repartition_by_key
from marginbook.operators.price_model import FEATURES
from marginbook.operators.ranking import top_rows_per_group
from marginbook.operators.small_forests import predict_group
from marginbook.settings import REGISTER_ORDER, ForestSettings
from marginbook.sources.scratch import Store, interim_tables, materialize

# Poisson(1) CDF: the probability that a bootstrap samples a row at most 0, 1, 2 ... times.
POISSON_CDF = tuple(accumulate(math.exp(-1) / math.factorial(k) for k in range(10)))
# Maximum number of projects in a group whose forest is trained in a single task.
SMALL_GROUP_ROWS = 2048


def predict_within_groups(
    features: DataFrame, group_keys: Sequence[str], forest: ForestSettings
) -> DataFrame:
    """Return the rows missing a price, with a ``predicted_price`` learned from their group's complete rows.

    Predictions are clipped to the price range of the group's complete rows and are independent of
    other groups. ``features`` is read several times, so pass a materialized DataFrame.
    """
    group_keys = list(group_keys)
    with interim_tables(features.sparkSession) as store:
        binned = store(
            _with_bins(
                features.filter("is_complete OR contract_price <= 0"),
                group_keys,
                forest,
            )
        )
        is_small = col("group_rows") <= SMALL_GROUP_ROWS
        estimates = _predict_in_tasks(binned.filter(is_small), group_keys, forest)
        if not (large_groups := binned.filter(~is_small)).isEmpty():
            estimates = estimates.unionByName(
                _predict_distributed(large_groups, group_keys, forest, store)
            )
        clipped_price = least(
            greatest(col("estimate") * col("highest"), "lowest"), "highest"
        )
        with_estimates = lookup_join(
            binned.filter("NOT is_complete"), estimates, [*group_keys, "bins"]
        )
        return materialize(
            with_estimates.select(
                *features.columns, clipped_price.alias("predicted_price")
            )
        )


def _predict_in_tasks(
    binned: DataFrame, group_keys: list[str], forest: ForestSettings
) -> DataFrame:
    """Compute an ``estimate`` for each bin vector missing a price, training each group's forest in a single task."""
    training_rows = binned.filter("is_complete").select(
        *group_keys, "bins", "project_type", "row_no", _normalized_price()
    )
    rows = repartition_by_key(
        training_rows.unionByName(
            _bins_to_predict(binned, group_keys), allowMissingColumns=True
        ),
        *group_keys,
    )
    uniform_draws = transform(
        _tree_ids(forest), lambda tree_id: _uniform_draw(forest, tree_id)
    )
    weights = transform(uniform_draws, _bootstrap_weight).cast("array<byte>")
    weighted = rows.select(*group_keys, "bins", "price", weights.alias("weights"))
    schema = weighted.select(
        *group_keys, "bins", col("price").alias("estimate")
    ).schema.toNullable()
    depth = forest.depth
    return weighted.groupBy(group_keys).applyInArrow(
        lambda group_table: predict_group(group_table, depth), schema
    )


def _predict_distributed(
    binned: DataFrame, group_keys: list[str], forest: ForestSettings, store: Store
) -> DataFrame:
    """Compute the same estimates as ``_predict_in_tasks`` for any group size, in one distributed pass per tree level."""
    node_keys = [*group_keys, "tree", "node"]
    rows = _bootstrap_root_nodes(binned, group_keys, forest)
    for _ in range(forest.depth):
        goes_right = coalesce(
            col("bins")[col("feature")] > col("last_left_bin"), lit(False)
        )
        with_splits = lookup_join(
            rows, store(_find_best_splits(rows, node_keys)), node_keys, "inner"
        )
        rows = store(
            with_splits.withColumn(
                "node", col("node") * 2 + goes_right.cast("int")
            ).select(rows.columns)
        )

    leaf_price = try_divide(F.sum(col("weight") * col("price")), F.sum("weight"))
    leaves = rows.groupBy(node_keys).agg(leaf_price.alias("leaf_price"))
    tree_predictions = lookup_join(
        rows.filter("weight = 0"), leaves, node_keys
    ).groupBy(*group_keys, "bins")
    return tree_predictions.agg(avg("leaf_price").alias("estimate"))


def _row_hash(forest: ForestSettings, *extra_columns: Column | str) -> Column:
    """Hash a project's position in its own registers, so that sampling in one group is independent of the others."""
    return xxhash64(lit(forest.seed), "project_type", "row_no", *extra_columns)


def _tree_ids(forest: ForestSettings) -> Column:
    return sequence(lit(1), lit(forest.trees))


def _uniform_draw(forest: ForestSettings, tree_id: Column | str) -> Column:
    return shiftrightunsigned(_row_hash(forest, tree_id), 11) / 2.0**53


def _bootstrap_weight(chance: Column) -> Column:
    return sum((chance >= threshold).cast("int") for threshold in POISSON_CDF)


def _normalized_price() -> Column:
    """Scale prices by the group maximum so that squaring them cannot overflow."""
    return (col("contract_price") / col("highest")).alias("price")


def _bins_to_predict(binned: DataFrame, group_keys: list[str]) -> DataFrame:
    return binned.filter("NOT is_complete").select(*group_keys, "bins").distinct()


def _with_bins(
    features: DataFrame, group_keys: list[str], forest: ForestSettings
) -> DataFrame:
    """Add the feature ``bins``, the ``group_rows`` count, and the ``lowest`` and ``highest`` price of complete rows.

    Bin edges are the midpoints between distinct values in a random sample of ``forest.bins`` complete rows per group.
    """

    def bin_edges(feature: str) -> Column:
        values = sort_array(collect_set(col(feature).cast("double")))
        return array_compact(
            transform(values, lambda value, i: (value + get(values, i + 1)) / 2)
        )

    def bin_index(feature_index: int, feature: str) -> Column:
        return size(
            F.filter(col("edges")[feature_index], lambda edge: edge < col(feature))
        )

    complete = features.filter("is_complete")
    sampled = top_rows_per_group(
        complete, group_keys, [_row_hash(forest), *REGISTER_ORDER], forest.bins
    )
    group_edges = sampled.groupBy(group_keys).agg(
        array(*map(bin_edges, FEATURES)).alias("edges")
    )
    price = when(col("is_complete"), col("contract_price"))
    group_stats = features.groupBy(group_keys).agg(
        count("*").alias("group_rows"),
        F.min(price).alias("lowest"),
        F.max(price).alias("highest"),
    )
    bins = array(
        *(bin_index(*indexed_feature) for indexed_feature in enumerate(FEATURES))
    )
    return (
        lookup_join(
            features, group_edges.join(group_stats, group_keys), group_keys, "inner"
        )
        .withColumn("bins", bins)
        .drop("edges")
    )


def _bootstrap_root_nodes(
    binned: DataFrame, group_keys: list[str], forest: ForestSettings
) -> DataFrame:
    """Initialize each tree's root with a bootstrap sample of complete rows, plus the bins to predict at ``weight`` 0."""
    tree_id = explode(_tree_ids(forest)).alias("tree")
    weight = _bootstrap_weight(_uniform_draw(forest, "tree")).alias("weight")
    training_rows = repartition_by_key(
        binned.filter("is_complete"), *group_keys, floor(col("row_no") / 1024)
    ).select("*", tree_id)
    sampled = training_rows.select(
        *group_keys, "bins", "tree", weight, _normalized_price()
    ).filter("weight > 0")
    return sampled.union(
        _bins_to_predict(binned, group_keys).select("*", tree_id, lit(0), lit(0.0))
    ).withColumn("node", lit(1))


def _find_best_splits(rows: DataFrame, node_keys: list[str]) -> DataFrame:
    """Find the split that most reduces squared error for each node with a row to predict; null if there is none."""
    histogram = (
        rows.select(
            *node_keys, posexplode("bins").alias("feature", "bin"), "weight", "price"
        )
        .groupBy(*node_keys, "feature", "bin")
        .agg(
            F.sum("weight").alias("weight"),
            F.sum(col("weight") * col("price")).alias("total"),
            bool_or(col("weight") == 0).alias("wanted"),
        )
    )
    bin_window = Window.partitionBy(*node_keys, "feature").orderBy("bin")
    cumulative_window = bin_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = bin_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    left_weight = F.sum("weight").over(cumulative_window)
    left_total = F.sum("total").over(cumulative_window)
    right_weight = F.sum("weight").over(full_window) - left_weight
    right_total = F.sum("total").over(full_window) - left_total
    mean_diff = try_divide(left_total, left_weight) - try_divide(
        right_total, right_weight
    )
    # Cast to single precision so that summation order cannot break ties between equally good splits.
    gain = (mean_diff * mean_diff * left_weight * right_weight).cast("float")
    candidates = histogram.repartition(*node_keys).withColumn("gain", gain)
    best_split = F.max(
        when(col("gain").isNotNull(), struct("gain", -col("feature"), "feature", "bin"))
    )
    node_splits = candidates.groupBy(node_keys).agg(
        bool_or("wanted").alias("wanted"), best_split.alias("best")
    )
    return node_splits.filter("wanted").selectExpr(
        *node_keys, "best.feature", "best.bin AS last_left_bin"
    )
