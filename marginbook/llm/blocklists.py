"""Read published URL blocklists and find each URL's longest match among millions of rules using equi-joins.

A URL is never compared with every rule for its host. It is expanded only into candidate join keys:
its host or a parent domain, paired with its path truncated to each prefix length used by that
domain's rules. Matching therefore tolerates any skew of URLs and rules toward a single host.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    explode,
    expr,
    least,
    left,
    lit,
    regexp_count,
    regexp_extract,
    sequence,
    struct,
    translate,
    when,
)

from marginbook.operators.joins import lookup_join
from marginbook.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"
# Captures an entry's host and path, skipping any hosts-file IP address, scheme, wildcard or trailing comment.
LIST_ENTRY = r"\A\s*(?:(?:0\.0\.0\.0|127\.0\.0\.1)\s+)?(?:\w+://)?+(?:\*?\.)?([^\s/?#]+)(/[^\s?#]*)?(?:\s+#.*|\s*)\z"


def read_rules(spark: SparkSession, path: str, verdict: str = BLOCK) -> DataFrame:
    """Read rules (``verdict``, ``host``, ``path``) from text files with one domain or URL per line.

    A bare domain matches all its paths, and hosts-file format is supported. Blank lines, ``#``
    comments and unparseable lines are skipped. URLs with a query or fragment are also skipped,
    because a rule on the path alone would match more than the list intended.
    """
    host, prefix = (regexp_extract("value", LIST_ENTRY, group) for group in (1, 2))
    rules = spark.read.text(path).select(lit(verdict), lowercase_host(host), prefix)
    return rules.toDF("verdict", "host", "path").filter("host <> ''")


def match_longest_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return one row per matched ``host`` and ``path``, with the ``name`` and ``verdict`` of its longest ``rule``.

    A rule matches its host and all subdomains by path prefix. The longest match takes precedence,
    with ties going to block rules. A null rule path is treated as empty, and a null rule host matches
    nothing. Duplicate rules count once. Raise ``ValueError`` for a verdict other than allow or block.
    """
    prefix = coalesce("path", lit("")).alias("prefix")
    rules = materialize(
        rules.select("verdict", lowercase_host(col("host")).alias("domain"), prefix)
    )
    is_valid = coalesce(col("verdict").isin(ALLOW, BLOCK), lit(False))
    invalid_count, max_labels = rules.agg(
        count_if(~is_valid), F.max(_count_host_labels("domain"))
    ).first()
    if invalid_count:
        raise ValueError(
            f"the verdict of {invalid_count} rules is neither {ALLOW} nor {BLOCK}"
        )
    verdicts = rules.groupBy("domain", "prefix").agg(
        bool_and(col("verdict") == ALLOW).alias("allows")
    )
    lengths = rules.groupBy("domain").agg(
        collect_set(F.length("prefix")).alias("lengths")
    )

    label_count = explode(
        sequence(lit(1), least(_count_host_labels("host"), lit(max_labels or 1)))
    )
    domains = urls.select("host", "path", label_count.alias("labels"))
    domains = domains.withColumn("domain", expr("substring_index(host, '.', -labels)"))
    length = explode(
        F.filter("lengths", lambda prefix_length: prefix_length <= F.length("path"))
    )
    keys = lookup_join(domains, lengths, ["domain"], "inner").select(
        "host", "path", "domain", length.alias("length")
    )
    matches = lookup_join(
        keys.withColumn("prefix", left("path", "length")),
        verdicts,
        ["domain", "prefix"],
        "inner",
    )

    rule_name = concat("domain", "prefix")
    best = F.min(
        struct(
            (-F.length(rule_name)).alias("shortness"), "allows", rule_name.alias("name")
        )
    )
    rule = struct(
        best["name"].alias("name"),
        when(best["allows"], ALLOW).otherwise(BLOCK).alias("verdict"),
    )
    return matches.groupBy("host", "path").agg(rule.alias("rule"))


def lowercase_host(host: Column) -> Column:
    """Lowercase the ASCII letters in a host, leaving all other characters unchanged."""
    return translate(host, ascii_uppercase, ascii_lowercase)


def _count_host_labels(host: str) -> Column:
    return regexp_count(host, lit(r"\.")) + 1
