"""Apply suggested corrections to the timesheet and restate each project's profit."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    inline,
    lit,
    sequence,
    shiftright,
    struct,
    when,
)

from marginbook.functions.arithmetic import sum_hours
from marginbook.operators import matching
from marginbook.operators.costing import sum_labor_cost, with_pay_rates, with_workload
from marginbook.operators.joins import (
    build_bloom_filter,
    lookup_join,
    split_by_bloom_filter,
    repartition_by_key,
)
from marginbook.plans.books import Books
from marginbook.session import run_concurrently
from marginbook.settings import REGISTER_ORDER
from marginbook.sources.schemas import SHEET_POSITION
from marginbook.sources.scratch import materialize
from marginbook.sources.sinks import write_table


def restate(books: Books, folder: str) -> DataFrame:
    """Write ``corrected_entries``, an ``audit`` of every change, and ``restatement``. Return the restatement."""
    entries = write_table(correct_entries(books), f"{folder}/corrected_entries")
    outputs = {
        "restatement": restatement(entries, books),
        "audit": audit_trail(entries),
    }
    writes = [
        partial(write_table, df, f"{folder}/{name}") for name, df in outputs.items()
    ]
    return run_concurrently(books.spark, writes)[0]


def correct_entries(books: Books) -> DataFrame:
    """Deduplicate entries and apply the suggested project code and department corrections.

    ``original_code`` and ``original_department`` preserve the source values, and ``deliveries`` counts occurrences.
    Only candidates for deduplication or correction are shuffled; all other entries pass straight through.
    """
    entries = books.entries
    projects = books.recorded_projects(status=False)
    code_matches = matching.repair_codes(entries, projects).select(
        "project_code", "suggested_code"
    )
    name_matches = matching.match_uncoded(entries, projects).select(
        "project_text", "matched_code"
    )
    department_matches = matching.repair_departments(entries, books.salaries).select(
        "department", "matched_department"
    )
    # Uncoded project text never equals a project code, so one join key covers both cases.
    keyed_df = entries.withColumn("booked_as", coalesce("project_code", "project_text"))
    lookups = {
        "booked_as": materialize(
            code_matches.union(name_matches)
            .toDF("booked_as", "suggested_code")
            .dropna()
        ),
        "department": materialize(department_matches.dropna()),
    }
    affected_keys = [
        _find_duplicate_positions(entries),
        *(lookup_df.select(key) for key, lookup_df in lookups.items()),
    ]
    candidates_df, unaffected_df = split_by_bloom_filter(
        keyed_df,
        materialize(build_bloom_filter(*affected_keys)),
        *(keys.columns for keys in affected_keys),
    )

    corrected_df = candidates_df.groupBy(candidates_df.columns).agg(
        F.count("*").alias("deliveries")
    )
    for key, lookup_df in lookups.items():
        corrected_df = lookup_join(corrected_df, lookup_df, [key])
    corrected_df = corrected_df.unionByName(
        unaffected_df.withColumn("deliveries", lit(1)), allowMissingColumns=True
    )
    corrections = {
        "project_code": coalesce("suggested_code", "project_code"),
        "department": coalesce("matched_department", "department"),
    }
    return corrected_df.select(
        *(
            corrections.get(column, col(column)).alias(column)
            for column in entries.columns
        ),
        col("project_code").alias("original_code"),
        col("department").alias("original_department"),
        "deliveries",
    )


def audit_trail(corrected_df: DataFrame) -> DataFrame:
    """Return one row per dropped duplicate or changed value, with its position, ``kind``, and old and new values."""

    def build_change_struct(
        kind: str, old_column: str, new_value: Column, count: Column
    ) -> Column:
        values = col(old_column).alias("old_value"), new_value.alias("new_value")
        return struct(lit(kind).alias("kind"), *values, count.alias("times"))

    changes = array(
        build_change_struct(
            "dropped_copy", "original_code", lit(None), col("deliveries") - 1
        ),
        build_change_struct(
            "code", "original_code", col("project_code"), _is_recoded().cast("long")
        ),
        build_change_struct(
            "department",
            "original_department",
            col("department"),
            _is_repriced().cast("long"),
        ),
    )
    applied_changes = corrected_df.select(*SHEET_POSITION, inline(changes)).filter(
        "times > 0"
    )
    return applied_changes.withColumn("times", explode(sequence(lit(1), "times"))).drop(
        "times"
    )


def restatement(corrected_df: DataFrame, books: Books) -> DataFrame:
    """Return each project's hours, labor cost and profit before and after correction, with affected entry counts."""
    hours = col("hours")
    delivery_count = col("deliveries")

    def aggregate_workload(
        df: DataFrame, hours: Column, suffix: str, *count_exprs: Column
    ) -> DataFrame:
        sum_exprs = sum_hours(hours).alias(f"hours_{suffix}"), sum_labor_cost(
            hours
        ).alias(f"labor_cost_{suffix}")
        return (
            with_pay_rates(df, books.salaries)
            .groupBy("project_code")
            .agg(*sum_exprs, *count_exprs)
        )

    original_columns = {
        "project_code": col("original_code"),
        "department": col("original_department"),
    }
    original_df = corrected_df.withColumns(original_columns)
    before_df = aggregate_workload(
        original_df,
        hours * delivery_count,
        "before",
        F.sum(delivery_count - 1).alias("dropped_entries"),
    )
    correction_counts = count_if(_is_recoded()).alias("gained_entries"), count_if(
        _is_repriced()
    ).alias("repriced_entries")
    after_df = aggregate_workload(corrected_df, hours, "after", *correction_counts)
    projects = with_workload(
        with_workload(books.projects(status=False), before_df), after_df
    )

    # The two sums run in different orders and may round differently, so unchanged projects reuse their "before" values.
    count_columns = ("dropped_entries", "gained_entries", "repriced_entries")
    is_changed = greatest(*count_columns) > 0
    for metric in ("hours", "labor_cost"):
        restated_value = when(is_changed, col(f"{metric}_after")).otherwise(
            col(f"{metric}_before")
        )
        projects = projects.withColumn(f"{metric}_after", restated_value)
    metric_exprs = (
        expr
        for suffix in ("before", "after")
        for expr in (
            f"hours_{suffix}",
            f"labor_cost_{suffix}",
            f"contract_price - (purchase_cost + labor_cost_{suffix}) AS profit_{suffix}",
        )
    )
    return projects.selectExpr(
        *REGISTER_ORDER, "project_code", *metric_exprs, *count_columns
    )


def _find_duplicate_positions(entries: DataFrame) -> DataFrame:
    """Find duplicate sheet positions. Nearly all are unique, so map-side aggregation would only waste task memory."""
    # Keep adjacent rows in the same partition so that the repeated file name compresses well in the shuffle.
    positions = entries.select(*SHEET_POSITION, shiftright("row_no", 10).alias("block"))
    position_counts = (
        repartition_by_key(positions, "source_file", "block")
        .groupBy(positions.columns)
        .count()
    )
    return position_counts.filter("count > 1").select(*SHEET_POSITION)


def _is_recoded() -> Column:
    return ~col("project_code").eqNullSafe(col("original_code"))


def _is_repriced() -> Column:
    return ~col("department").eqNullSafe(col("original_department"))
