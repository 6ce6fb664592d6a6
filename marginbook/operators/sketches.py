"""Single-scan approximate aggregations using fixed-size sketches, for when exact results are too expensive."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    count,
    date_add,
    explode,
    expr,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from marginbook.functions.dates import Period, month_start
from marginbook.operators.timesheet import with_pushdown_barrier

# 2^14 HyperLogLog (HLL) registers give a standard error of 0.8%, using at most 16 kB per sketch.
SKETCH_BITS = 14
# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000
TRAILING_DAYS = 90
# Each scan task emits a sketch of up to 1 MB, so sketches are merged in this many groups before the final merge.
MERGE_GROUPS = 256


def efficiency_percentiles(
    financials: DataFrame, percents: Sequence[int] = (25, 50, 75, 90)
) -> DataFrame:
    """Compute approximate percentiles of profit per hour, per project type and for ``all`` projects."""
    fractions = [percent / 100 for percent in percents]
    rollup = financials.rollup("project_type").agg(
        count("*").alias("project_count"),
        percentile_approx("efficiency_score", fractions, PERCENTILE_ACCURACY).alias(
            "score"
        ),
    )
    scores = rollup.withColumn("percent", lit(list(percents))).select(
        coalesce("project_type", lit("all")).alias("scope"),
        "project_count",
        inline(arrays_zip("percent", "score")),
    )
    return scores.select("scope", "percent", "project_count", "score")


def _code_sketch() -> Column:
    # Hash the code first, because HLL sketches ignore empty strings.
    return hll_sketch_agg(xxhash64("project_code"), SKETCH_BITS).alias("codes")


def _estimate_distinct_codes(sketches: Column) -> Column:
    return hll_sketch_estimate(hll_union_agg(sketches))


def active_projects(entries: DataFrame) -> DataFrame:
    """Estimate distinct project codes per department and week, merging the sketches for subtotals."""
    group_sketches = (
        with_pushdown_barrier(entries, "project_code", "week")
        .dropna(subset=["project_code", "department", "week"])
        .groupBy("department", "week")
        .agg(count("*").alias("entries"), _code_sketch())
    )
    level = lit(["department_week", "department", "week", "all"])[
        grouping_id().cast("int")
    ]
    cube = group_sketches.cube("department", "week").agg(
        level.alias("level"),
        F.sum("entries").alias("entries"),
        _estimate_distinct_codes(col("codes")).alias("active_projects"),
    )
    return cube.select("level", "department", "week", "entries", "active_projects")


def busiest_projects(entries: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find heavy hitters: every code with over ``min_share`` of the coded entries, and none with under half that.

    The error of a frequent-items sketch is at most 3.5 / sketch size, as a fraction of all entries.
    The sketch is sized to keep this below a quarter of ``min_share``, and the cutoff is ``0.75 * min_share``.
    """
    top_k = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(14 / min_share)
    coded_entries = with_pushdown_barrier(entries, "project_code").filter(
        col("project_code").isNotNull()
    )
    merge_group = spark_partition_id() % MERGE_GROUPS
    partial_sketches = coded_entries.groupBy(merge_group.alias("merge_group")).agg(
        expr(f"approx_top_k_accumulate(project_code, {max_items_tracked}) AS sketch"),
        count("*").alias("entries"),
    )
    # Group by a constant: combining zero sketches fails, and a global aggregate would attempt it on empty partitions.
    merged = partial_sketches.groupBy(lit("all")).agg(
        expr(
            f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {top_k}) AS frequent"
        ),
        F.sum("entries").alias("coded_entries"),
    )
    estimates = merged.select(
        inline("frequent").alias("project_code", "estimated_entries"), "coded_entries"
    )
    return estimates.filter(
        col("estimated_entries") >= col("coded_entries") * (0.75 * min_share)
    )


def daily_sketches(snapshots: DataFrame) -> DataFrame:
    """Compute the row count and a mergeable HLL sketch of project ``codes`` per report date."""
    return snapshots.groupBy("report_date").agg(
        count("*").alias("row_count"), _code_sketch()
    )


def estimate_distinct_projects(sketches: DataFrame, period: Period) -> DataFrame:
    """Merge daily sketches into a single-row estimate of the distinct ``projects`` in ``period``."""
    return sketches.filter(period.holds()).agg(
        _estimate_distinct_codes(col("codes")).alias("projects")
    )


def estimate_projects_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate daily, month-to-date and trailing 90-day distinct project counts from daily sketches."""
    day_offset = explode(sequence(lit(0), lit(TRAILING_DAYS - 1)))
    exploded = sketches.withColumnRenamed("report_date", "sketched_on").withColumn(
        "age", day_offset
    )
    exploded = exploded.withColumn("report_date", date_add("sketched_on", "age"))
    is_same_day = col("age") == 0
    is_same_month = col("sketched_on") >= month_start("report_date")
    code_sketch = col("codes")
    return (
        exploded.join(sketches.select("report_date"), "report_date", "left_semi")
        .groupBy("report_date")
        .agg(
            F.sum(when(is_same_day, col("row_count"))).alias("row_count"),
            _estimate_distinct_codes(when(is_same_day, code_sketch)).alias(
                "projects_on_day"
            ),
            _estimate_distinct_codes(when(is_same_month, code_sketch)).alias(
                "projects_month_to_date"
            ),
            _estimate_distinct_codes(code_sketch).alias("projects_90_days"),
        )
    )
