"""Match hours booked under an incorrect code or name to the intended project or department.

All lookups are equi-joins on derived keys. The reference side is first aggregated to one row per
join key, so no string is ever compared against a list of candidates.
"""

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    arrays_overlap,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    left,
    lit,
    nullif,
    overlay,
    regexp_replace,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from marginbook.operators.costing import with_labor_cost
from marginbook.operators.joins import lookup_join, repartition_by_key
from marginbook.operators.timesheet import tally
from marginbook.sources.scratch import materialize


def repair_codes(entries: DataFrame, projects: DataFrame) -> DataFrame:
    """Suggest the most likely registered code for each unregistered timesheet code.

    ``method`` is ``prefix`` if a name was typed directly after a registered code, ``one_edit`` if
    exactly one registered code is at edit distance 1, ``ambiguous`` if several are, or ``none``.
    """
    registered = projects.filter(col("project_code") != "").select("project_code")
    code_totals = tally(entries, "project_code").filter(col("project_code").isNotNull())
    unregistered = code_totals.join(registered.distinct(), "project_code", "left_anti")
    unregistered = unregistered.selectExpr(
        "project_code", "entries", "hours AS total_hours"
    )
    with_prefix = materialize(_with_longest_prefix(unregistered, registered))
    edit_matches = _find_single_edit_matches(
        with_prefix.filter(col("prefix").isNull()), registered
    )

    is_unique = col("lowest") == col("highest")
    method = (
        when(col("prefix").isNotNull(), "prefix")
        .when(is_unique, "one_edit")
        .when(~is_unique, "ambiguous")
    )
    return with_prefix.join(edit_matches, "project_code", "left").select(
        *unregistered.columns,
        method.otherwise("none").alias("method"),
        coalesce("prefix", when(is_unique, col("lowest"))).alias("suggested_code"),
    )


def _code_lengths(codes: DataFrame) -> Column:
    """Return the small set of distinct code lengths as an array-valued scalar subquery."""
    return codes.agg(collect_set(F.length("project_code"))).scalar()


def _with_longest_prefix(unregistered: DataFrame, registered: DataFrame) -> DataFrame:
    """Add each code's longest registered ``prefix`` that is not followed by an ASCII letter or digit."""
    code = col("project_code")
    length = col("length")
    has_name_suffix = substring(code, length + 1, 1).rlike("[^A-Za-z0-9]")
    candidates = unregistered.withColumn("lengths", _code_lengths(registered)).select(
        code, explode("lengths").alias("length")
    )
    longest_prefixes = (
        candidates.filter(has_name_suffix)
        .withColumn("prefix", left(code, length))
        .join(registered.distinct().toDF("prefix"), "prefix", "left_semi")
        .groupBy("project_code")
        .agg(left(code, F.max(length)).alias("prefix"))
    )
    return unregistered.join(longest_prefixes, "project_code", "left")


def _find_single_edit_matches(
    unregistered: DataFrame, registered: DataFrame
) -> DataFrame:
    """Return the ``lowest`` and ``highest`` registered code at edit distance 1 from each unregistered code.

    Two codes are one edit apart if deleting a character from one yields the other, or if deleting the
    same position from both yields the same string. Two candidates are enough to detect ambiguity, so
    the index keeps one row per deletion variant and position, however many codes share it.
    """
    join_keys = ["remainder_hash", "remainder"]
    query_variants = _deletion_variants(unregistered, _code_lengths(registered))
    original_code = overlay("remainder", "omitted", "gap", 0)
    variant_index = (
        _deletion_variants(registered.distinct(), _code_lengths(unregistered))
        .join(query_variants, join_keys, "left_semi")
        .groupBy(*join_keys, col("gap").alias("registered_gap"))
        .agg(
            F.min(original_code).alias("lowest"), F.max(original_code).alias("highest")
        )
    )
    is_insertion_or_deletion = (
        greatest("gap", "registered_gap") > F.length("remainder") + 1
    )
    return (
        query_variants.join(variant_index, join_keys)
        .filter(is_insertion_or_deletion | (col("gap") == col("registered_gap")))
        .groupBy("project_code")
        .agg(F.min("lowest").alias("lowest"), F.max("highest").alias("highest"))
    )


def _deletion_variants(codes: DataFrame, other_lengths: Column) -> DataFrame:
    """Explode each code into its single-character deletions, plus the full code with a ``gap`` past its end."""
    code = col("project_code")
    length = F.length("project_code")
    position = col("gap")
    candidates = codes.filter(
        arrays_overlap(other_lengths, sequence(length - 1, length + 1))
    ).select(code)
    positions = explode(array_append(sequence(lit(1), length), length + 2))
    variants = repartition_by_key(candidates, xxhash64(code)).withColumn(
        "gap", positions
    )
    variants = variants.withColumns(
        {
            "remainder": overlay(code, lit(""), position, 1),
            "omitted": substring(code, position, 1),
        }
    )
    # Force a sort-merge join: Spark's size estimates ignore the explode, so it would broadcast the variants.
    return variants.withColumn("remainder_hash", xxhash64("remainder")).hint("merge")


def normalize_text(column: str) -> Column:
    """Apply NFKC normalization, lowercase and remove whitespace; return null if the result is empty."""

    # Spark has no built-in function for Unicode normalization.
    @arrow_udf("string")
    def normalize_unicode(texts: pa.Array) -> pa.Array:
        values = texts.to_pylist()
        return pa.array(
            [
                value and unicodedata.normalize("NFKC", value).lower()
                for value in values
            ],
            pa.string(),
        )

    return nullif(
        regexp_replace(normalize_unicode(column), r"\p{IsWhite_Space}+", ""), lit("")
    )


def match_uncoded(entries: DataFrame, projects: DataFrame) -> DataFrame:
    """Match uncoded project texts by name, returning the candidate count and the code if it is unique."""
    uncoded = entries.filter(
        col("project_text").isNotNull() & col("project_code").isNull()
    )
    text_totals = tally(uncoded, "project_text").selectExpr(
        "project_text", "entries", "hours AS total_hours"
    )
    name_lookup = (
        projects.select(
            normalize_text("project_name").alias("plain_name"), "project_code"
        )
        .distinct()
        .groupBy("plain_name")
        .agg(count("*").alias("candidates"), F.min("project_code").alias("first_code"))
    )
    matched = lookup_join(
        text_totals.withColumn("plain_name", normalize_text("project_text")),
        name_lookup,
        ["plain_name"],
    )
    return matched.fillna(0, ["candidates"]).select(
        *text_totals.columns,
        "candidates",
        when(col("candidates") == 1, col("first_code")).alias("matched_code"),
    )


def repair_departments(entries: DataFrame, salaries: DataFrame) -> DataFrame:
    """Match each department missing from the salary table to a listed one by normalized name, if unique.

    ``cost_correction`` is the labor cost at the matched department's rate minus the cost at the fallback rate.
    """
    department_costs = with_labor_cost(
        tally(entries, "department").dropna(subset="department"), salaries
    )
    unlisted = department_costs.filter("rate_is_fallback").withColumn(
        "plain_name", normalize_text("department")
    )
    salary_lookup = salaries.groupBy(
        normalize_text("department").alias("plain_name")
    ).agg(
        count("*").alias("candidates"),
        F.min(struct("department", "annual_salary")).alias("first"),
    )
    match = when(col("candidates") == 1, col("first"))
    matched_cost = col("hours") * match["annual_salary"] / col("hours_per_year")
    return unlisted.join(salary_lookup, "plain_name", "left").select(
        "department",
        "entries",
        col("hours").alias("total_hours"),
        "labor_cost",
        coalesce("candidates", lit(0)).alias("candidates"),
        match["department"].alias("matched_department"),
        (matched_cost - col("labor_cost")).alias("cost_correction"),
    )
