"""Tests for distributed row numbering, percentiles and connected components against in-memory references."""

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, desc, least, lit

from marginbook.operators.components import connected_components
from marginbook.operators.joins import ROWS_PER_FILE, repartition_for_write
from marginbook.operators.percentiles import exact_percentiles, exact_percentiles_by
from marginbook.operators.ranking import (
    number_rows,
    number_rows_per_group,
    top_rows_per_group,
)
from tests.compare import collect_sorted_rows

QUANTILES = [0, 0.25, 0.5, 0.75, 0.9, 1]
RNG = np.random.default_rng(3)
DISTRIBUTIONS = {
    "one value": [7.0],
    "four values": [1.0, 2.0, 4.0, 10.0],
    "heavy tails": RNG.standard_cauchy(30_000) * 1e4,
    "mostly zeros": np.concatenate(
        [np.zeros(9_000), -np.zeros(100), RNG.normal(size=5_000)]
    ),
    "crowded": np.concatenate(
        [1e6 + RNG.random(30_000) * 1e-6, [1e6 - 500, 1e6 + 500]]
    ),
    "every magnitude": np.concatenate(
        [10.0 ** np.arange(-300, 300, 3), -(10.0 ** np.arange(-300, 300, 7))]
    ),
}


@pytest.mark.parametrize("name", DISTRIBUTIONS)
def test_percentiles_are_exact(spark, name):
    values = DISTRIBUTIONS[name]
    df = spark.createDataFrame(pa.table({"x": [*values, None, float("nan")]}))
    assert exact_percentiles(df, "x", QUANTILES) == pytest.approx(
        np.quantile(values, QUANTILES), rel=1e-15, abs=0
    )


def test_percentiles_are_computed_per_group(spark):
    values = RNG.lognormal(size=9_001)
    df = spark.createDataFrame(
        pa.table({"x": values, "part": np.arange(len(values)) % 3})
    )
    expected = {
        group: pytest.approx(np.quantile(values[group::3], QUANTILES), rel=1e-15)
        for group in range(3)
    }
    assert exact_percentiles_by(df, "part", "x", QUANTILES) == expected


def test_percentiles_return_none_for_empty_input(spark):
    assert exact_percentiles(spark.range(0), "id", [0.5]) is None


def test_rows_are_numbered_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = (
        spark.range(5_000)
        .withColumn("part", least(col("id") % 10, lit(2)))
        .repartition(7)
    )
    assert collect_sorted_rows(number_rows(df, [desc("id")]), "id", "position") == [
        (id, 5_000 - id) for id in range(5_000)
    ]

    group_counts = defaultdict(int)
    for _, group, row_number in collect_sorted_rows(
        number_rows_per_group(df, ["part"], ["id"], "place")
    ):
        group_counts[group] += 1
        assert row_number == group_counts[group]
    assert group_counts == {0: 500, 1: 500, 2: 4_000}


@pytest.mark.parametrize("count", [3, 1_200])
def test_top_rows_per_group(spark, count):
    df = spark.range(0, 9_000, 1, 3).withColumn("part", col("id") % 2)
    expected = [
        (group, index + 1, 8_998 + group - 2 * index)
        for group in range(2)
        for index in range(count)
    ]
    assert (
        collect_sorted_rows(
            top_rows_per_group(df, ["part"], [desc("id")], count),
            "part",
            "position",
            "id",
        )
        == expected
    )


def test_repartitions_for_write_only_to_avoid_small_files(spark, configure):
    parallelism = spark.sparkContext.defaultParallelism
    configure({"spark.sql.shuffle.partitions": str(8 * parallelism)})
    df = spark.range(1_000).selectExpr("id % 400 AS key").distinct()
    assert collect_sorted_rows(repartition_for_write(df, 400)) == [
        (key,) for key in range(400)
    ]
    assert repartition_for_write(df, 400).rdd.getNumPartitions() == parallelism
    assert (
        repartition_for_write(
            df, 3 * parallelism * ROWS_PER_FILE
        ).rdd.getNumPartitions()
        == 3 * parallelism
    )
    assert repartition_for_write(df, 5 * parallelism * ROWS_PER_FILE) is df


def test_connected_components_of_chains_stars_and_cycles(spark):
    node_names = [f"node {index}" for index in range(900)]
    random.Random(5).shuffle(node_names)
    chain = node_names[:500]
    star = node_names[500:800]
    cycle = node_names[800:880]
    pairs = node_names[880:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star),
        *zip(cycle, cycle[1:] + cycle[:1]),
        *zip(pairs[::2], pairs[1::2]),
        *zip(pairs[1::2], pairs[::2]),
    ]
    edge_table = pa.table(list(zip(*edges)), names=["node", "neighbour"])
    nodes_by_component = defaultdict(list)
    for node, component in collect_sorted_rows(
        connected_components(spark.createDataFrame(edge_table))
    ):
        nodes_by_component[component].append(node)
    assert sorted(nodes_by_component.values()) == sorted(
        map(sorted, [chain, star, cycle, *zip(pairs[::2], pairs[1::2])])
    )
    assert all(component in nodes for component, nodes in nodes_by_component.items())
