"""Connected components of a graph of any size and shape.

Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
analysis", ICDE 2020): every node merges into the neighbour with the lowest hash. Each step removes
a constant fraction of the nodes, so even a long chain takes a logarithmic number of steps, and a
high-degree node needs only partial aggregation and splittable joins.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    least,
    lit,
    struct,
    xxhash64,
)

from marginbook.operators.joins import repartition_for_write, lookup_join
from marginbook.sources.scratch import interim_tables, materialize


def connected_components(
    edges: DataFrame, expected_edges: int | None = None
) -> DataFrame:
    """Label each connected ``node`` with its ``component``, given ``node`` and ``neighbour`` columns of one type.

    A component's label is one of its node IDs. Every step is materialized, so none depends on the
    executors that computed the previous one. ``expected_edges`` only sizes the first step's files.
    """
    with interim_tables(edges.sparkSession) as checkpoint:
        edges, mappings = _deduplicate_edges(edges), []
        edges = checkpoint(
            edges
            if expected_edges is None
            else repartition_for_write(edges, expected_edges)
        )
        while count := edges.count():
            mappings.append(
                checkpoint(
                    repartition_for_write(
                        _select_representatives(edges, step=len(mappings)), count
                    )
                )
            )
            edges = checkpoint(
                repartition_for_write(
                    _deduplicate_edges(_contract_edges(edges, mappings[-1])), count
                )
            )

        labels = (mappings.pop() if mappings else edges).toDF("node", "component")
        for representatives in reversed(mappings):
            labelled = lookup_join(
                representatives, labels.withColumnRenamed("node", "leader"), ["leader"]
            )
            labels = labelled.select(
                "node", coalesce("component", "leader").alias("component")
            )
        return materialize(labels)


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    ordered_endpoints = [
        "least(node, neighbour) AS node",
        "greatest(node, neighbour) AS neighbour",
    ]
    return edges.filter("node <> neighbour").selectExpr(*ordered_endpoints).distinct()


def _select_representatives(edges: DataFrame, step: int) -> DataFrame:
    """Map each node to the node with the lowest hash among itself and its neighbours.

    The first step orders by node ID instead. Callers connect each member of a group to its
    smallest ID, so these star subgraphs all contract in a single step.
    """

    def build_sort_key(endpoint: str) -> Column:
        node_hash = xxhash64(lit(step), endpoint) if step else lit(0)
        return struct(node_hash.alias("lot"), col(endpoint).alias("name"))

    min_key = least(build_sort_key("node"), build_sort_key("neighbour"))
    candidates = edges.select(
        explode(array("node", "neighbour")).alias("node"), min_key.alias("winner")
    )
    return candidates.groupBy("node").agg(F.min("winner")["name"].alias("leader"))


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    for key in edges.columns:
        edges = (
            lookup_join(edges, representatives.toDF(key, "leader"), [key])
            .drop(key)
            .withColumnRenamed("leader", key)
        )
    return edges
