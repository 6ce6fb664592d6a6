"""Entity resolution for register rows that refer to the same re-entered, recoded or renamed project."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    lit,
    nullif,
    struct,
    trim,
)

from marginbook.functions.formatting import ascii_upper, text
from marginbook.operators.components import connected_components
from marginbook.operators.joins import lookup_join
from marginbook.settings import REGISTER_ORDER
from marginbook.sources.scratch import materialize


def _normalize_link_key(column: str) -> Column:
    return nullif(ascii_upper(trim(column)), lit(""))


def project_families(projects: DataFrame) -> DataFrame:
    """Assign each project to a family: the connected component of rows linked by matching codes or names.

    Matching ignores surrounding spaces and ASCII case, and blank values never match. A family is
    identified by its first row in register order.

    Rows that share a code are collapsed into one node, and nodes that share a name are linked only
    to the minimum node for that name. The graph therefore has at most one edge per row, and none
    for the vast majority of projects, whose name maps to a single code.
    """
    normalized = projects.select(
        *REGISTER_ORDER,
        "project_code",
        _normalize_link_key("project_name").alias("name"),
    )
    node_id = coalesce(
        text("code ", _normalize_link_key("project_code")),
        text("name ", col("name")),
        text("row ", concat_ws(" ", "project_type", "row_no", "source_file")),
    )
    project_nodes = materialize(normalized.withColumn("node", node_id))

    node_bounds = project_nodes.groupBy("name").agg(
        F.min("node").alias("neighbour"), F.max("node").alias("highest")
    )
    edges = lookup_join(
        project_nodes, node_bounds.filter("neighbour < highest"), ["name"], "inner"
    )
    components = connected_components(edges.select("node", "neighbour"))

    labelled = lookup_join(project_nodes, components, ["node"]).withColumn(
        "family", coalesce("component", "node")
    )
    members = materialize(labelled.drop("name", "node", "component"))
    families = members.groupBy("family").agg(
        F.min(struct(*REGISTER_ORDER)).alias("first"),
        count("*").alias("family_rows"),
        count_distinct("project_code").alias("family_codes"),
    )
    return lookup_join(members, families, ["family"]).selectExpr(
        *REGISTER_ORDER,
        "project_code",
        "first.project_type AS family_type",
        "first.source_file AS family_file",
        "first.row_no AS family_row_no",
        "family_rows",
        "family_codes",
    )
