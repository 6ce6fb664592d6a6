"""Classify URLs by explicit rules, falling back to learned path templates.

A host's paths form a tree. Infrequent segments are treated as variables and replaced with
wildcards. Branches with indistinguishable label distributions are merged, and each path through the
resulting tree is a template. If nearly all of a template's labelled URLs are bad, it is blocked.
This also blocks its unlabelled URLs, such as calendar pages that have not been crawled yet.

Paths are generalised with distributed aggregations and joins. Only branches that cover a minimum
fraction of their host's paths reach the merge task, so it stays small regardless of host size.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from typing import Literal, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_sort,
    bit_xor,
    bool_and,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    expr,
    greatest,
    lit,
    posexplode,
    regexp_extract,
    regexp_replace,
    sha2,
    split,
    struct,
    substring,
    try_divide,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from marginbook.llm.blocklists import ALLOW, BLOCK, match_longest_rules, lowercase_host
from marginbook.llm.path_tree import Similarity, Tally, merge_branches
from marginbook.llm.rows import column, wrap_rows_in_struct
from marginbook.operators.joins import lookup_join
from marginbook.sources.scratch import Store, interim_tables, materialize

HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
EXTENSION = r"\.[A-Za-z][A-Za-z0-9]{0,4}\z"
# Wildcards for a numeric segment, any other segment, and the remainder of a path.
NUMBER, ANYTHING, REST = "{n}", "*", "**"
BRANCH_TEMPLATE_SCHEMA = pa.schema(
    {
        "branch_id": pa.binary(),
        "template": pa.string(),
        "labelled": pa.int64(),
        "bad": pa.int64(),
    }
)


class Rule(NamedTuple):
    """An allow or block rule for the prefix ``path`` on a lowercase ``host`` and all its subdomains."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class TemplateSettings:
    """Settings for learning and classifying path templates.

    A segment stays literal, and a branch is expanded, if it occurs in at least ``min_paths`` of a
    host's distinct paths and at least ``min_share`` of them. A template's purity is its fraction of
    bad URLs after additive smoothing, with ``smoothing`` added to both the good and bad counts.
    Templates with a purity of ``max_purity`` or more are blocked.
    """

    min_paths: int = 3
    min_share: float = 0.0005
    similarity: Similarity = Similarity()
    smoothing: float = 2
    max_purity: float = 0.75


def classify_urls(
    df: DataFrame,
    rules: Iterable[Rule] | DataFrame = (),
    settings: TemplateSettings = TemplateSettings(),
    url_column: str = "url",
    label_column: str = "is_bad",
    result_column: str = "url_filter",
) -> DataFrame:
    """Add a struct column with the ``verdict`` for each row's URL and the supporting evidence.

    - ``host`` is the text from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z
      lowercased. ``path`` runs from there to the next ``?`` or ``#``.
    - ``rule`` is the longest matching rule, if any, and sets the verdict. Block rules win ties.
      A list of rules is inlined into the query plan, which works for up to a few hundred. A DataFrame
      of rules, as returned by ``blocklists.read_rules``, is joined and can be any size.
    - If no rule matches, the verdict depends on the ``purity`` of the path's ``template``, computed
      from its ``labelled`` and ``bad`` counts. Rows with a null label are excluded from these counts
      but are still classified.

    A null URL, or one without ``://``, has an empty host and path. Long URLs are not truncated.
    Duplicate rows are preserved, and each contributes its label. Other columns are preserved, except
    that an existing ``result_column`` is replaced. Empty input returns an empty DataFrame.
    """
    host, path = _extract_host_and_path(url_column)
    templates = learn_templates(df, settings, url_column, label_column)
    if isinstance(rules, DataFrame):
        templates = templates.join(
            match_longest_rules(templates, rules), ["host", "path"], "left"
        )
        rule = col("rule")
    else:
        rule = _match_longest_rule(rules, col("host"), col("path"))
    joined = lookup_join(
        wrap_rows_in_struct(df, host=host, path=path), templates, ["host", "path"]
    )
    verdict = coalesce(
        rule["verdict"], when(col("purity") >= settings.max_purity, BLOCK), lit(ALLOW)
    )
    evidence_columns = ("template", "labelled", "bad", "purity")
    result = struct(
        "host",
        "path",
        rule["name"].alias("rule"),
        verdict.alias("verdict"),
        *evidence_columns,
    )
    passthrough_columns = (
        col("row")[name].alias(name)
        for name in df.columns
        if name.lower() != result_column.lower()
    )
    return joined.select(*passthrough_columns, result.alias(result_column))


def learn_templates(
    df: DataFrame,
    settings: TemplateSettings = TemplateSettings(),
    url_column: str = "url",
    label_column: str = "is_bad",
) -> DataFrame:
    """Return each distinct ``host`` and ``path`` with its ``template`` and the template's label counts and ``purity``."""
    host, path = _extract_host_and_path(url_column)
    urls = df.select(host, path, column(label_column).cast("boolean")).toDF(
        "host", "path", "is_bad"
    )
    paths = urls.groupBy("host", "path").agg(
        count("is_bad").alias("labelled"), count_if("is_bad").alias("bad")
    )

    def merge_host_branches(branches: pa.Table) -> pa.Table:
        _, branch_ids, segments, labelled_counts, bad_counts = (
            branches.to_pydict().values()
        )
        merged = merge_branches(
            zip(segments, map(Tally, labelled_counts, bad_counts)), settings.similarity
        )
        rows = (
            (branch_ids[index], template, counts.labelled, counts.bad)
            for index, template, counts in merged
        )
        return pa.table(list(zip(*rows)), schema=BRANCH_TEMPLATE_SCHEMA)

    with interim_tables(df.sparkSession) as store:
        paths = store(
            paths.withColumn("path_id", _url_digest(col("host"), col("path")))
        )
        path_branches = paths.join(_assign_branches(paths, settings, store), "path_id")
        path_branches = store(
            path_branches.withColumn(
                "branch_id", _url_digest(col("host"), concat_ws("/", lit(""), "branch"))
            )
        )
        label_totals = (F.sum(name).alias(name) for name in ("labelled", "bad"))
        branches = path_branches.groupBy("host", "branch_id", "branch").agg(
            *label_totals
        )
        templates = branches.groupBy("host").applyInArrow(
            merge_host_branches, from_arrow_schema(BRANCH_TEMPLATE_SCHEMA)
        )
        purity = try_divide(
            col("bad") + settings.smoothing, col("labelled") + 2 * settings.smoothing
        )
        path_templates = lookup_join(
            path_branches.select("host", "path", "branch_id"), templates, ["branch_id"]
        )
        return materialize(
            path_templates.drop("branch_id").withColumn("purity", purity)
        )


def _extract_host_and_path(url_column: str) -> tuple[Column, Column]:
    url = coalesce(column(url_column).cast("string"), lit(""))
    host, path = (regexp_extract(url, HOST_AND_PATH, group) for group in (1, 2))
    return lowercase_host(host), path


def _url_digest(host: Column, path: Column) -> Column:
    """Hash the host and path into a compact join key, to avoid copying a long path for each of its segments."""
    return unhex(substring(sha2(concat(host, path), 256), 1, 32))


def _match_longest_rule(rules: Iterable[Rule], host: Column, path: Column) -> Column:
    """Return the ``name`` and ``verdict`` of the longest matching rule, or null if none matches."""
    rule_cases = []
    for rule in sorted(
        rules, key=lambda rule: (-len(str(rule)), rule.verdict != BLOCK, str(rule))
    ):
        if rule.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"the verdict on {rule} must be {ALLOW} or {BLOCK}")
        is_match = concat(lit("."), host).endswith(f".{rule.host}") & path.startswith(
            rule.path
        )
        rule_cases.append(
            when(
                is_match,
                struct(
                    lit(str(rule)).alias("name"), lit(rule.verdict).alias("verdict")
                ),
            )
        )
    return coalesce(
        *rule_cases, lit(None).cast("struct<name: string, verdict: string>")
    )


def _assign_branches(
    paths: DataFrame, settings: TemplateSettings, store: Store
) -> DataFrame:
    """Assign each path a ``branch`` by replacing rare segments with wildcards and truncating at the first rare prefix."""
    min_support = greatest(
        lit(settings.min_paths), ceil(count("*") * settings.min_share)
    ).alias("enough")
    split_paths = lookup_join(
        paths, paths.groupBy("host").agg(min_support), ["host"]
    ).select(
        "path_id",
        xxhash64("host").alias("site"),
        "enough",
        split(expr("substr(path, 2)"), "/").alias("segments"),
    )
    segments = split_paths.select(
        "*", posexplode("segments").alias("depth", "segment")
    ).drop("segments")
    segment_key = xxhash64("site", "depth", "segment")

    extension = regexp_extract("segment", EXTENSION, 0)
    is_number = regexp_replace("segment", EXTENSION, "").rlike(r"\A[0-9]+\z")
    wildcard = concat(when(is_number, NUMBER).otherwise(ANYTHING), extension)
    segment_or_wildcard = when(
        col("is_common") | (col("segment") == ""), col("segment")
    ).otherwise(wildcard)
    generalised = _flag_frequent_keys(
        segments.withColumn("key", segment_key)
    ).withColumn("segment", segment_or_wildcard)

    # Identify each tree node by a cumulative hash of the segments in its path prefix.
    node_key = bit_xor(segment_key).over(Window.partitionBy("path_id").orderBy("depth"))
    nodes = _flag_frequent_keys(
        store(generalised.withColumn("key", node_key).drop("is_common", "site"))
    )
    frequent_prefix = array_sort(
        collect_list(when(col("is_common"), struct("depth", "segment")))
    )["segment"]
    branch = when(bool_and("is_common"), frequent_prefix).otherwise(
        array_append(frequent_prefix, REST)
    )
    return nodes.groupBy("path_id").agg(branch.alias("branch"))


def _flag_frequent_keys(segments: DataFrame) -> DataFrame:
    """Flag segments whose ``key`` occurs in at least ``enough`` paths. Only the small set of frequent keys is joined."""
    frequent_keys = (
        segments.groupBy("key")
        .agg((count("*") >= F.max("enough")).alias("is_common"))
        .where("is_common")
    )
    return lookup_join(segments, frequent_keys, ["key"]).fillna(False, ["is_common"])
