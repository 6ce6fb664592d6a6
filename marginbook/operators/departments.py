"""Department-level aggregates, rankings and project contributions.

Department names are matched exactly, without normalization. Totals include all of a department's
hours, whether or not they were booked on a registered project.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    min_by,
    row_number,
    struct,
    try_divide,
    when,
)

from marginbook.functions.arithmetic import (
    round_for_comparison,
    sum_hours,
    share,
    total,
)
from marginbook.operators.costing import with_labor_cost, with_pay_rates
from marginbook.operators.ranking import top_rows_per_group, with_position
from marginbook.operators.registers import deduplicate_by_code
from marginbook.settings import UNKNOWN, Thresholds


def department_workload(bookings: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Aggregate hours, distinct project codes and tasks for each department that has entries."""
    return (
        bookings.filter(col("department").isNotNull())
        .groupBy(*scope, "department")
        .agg(
            sum_hours("hours").alias("total_hours"),
            count("project_code").alias("num_projects"),
            F.sum("tasks").alias("num_tasks"),
        )
    )


def department_summary(
    bookings: DataFrame, salaries: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Return each department's workload, pay rates and labor cost. Division by zero yields null."""
    workload = department_workload(bookings, scope)
    return with_pay_rates(workload, salaries).select(
        *workload.columns,
        "annual_salary",
        "hourly_rate",
        (col("total_hours") * col("hourly_rate")).alias("total_labor_cost"),
        try_divide("total_hours", "num_projects").alias("hours_per_project"),
        try_divide("total_hours", "num_tasks").alias("hours_per_task"),
    )


def department_costs(entries: DataFrame, salaries: DataFrame) -> DataFrame:
    """Return only hours and labor cost per department. Needs no project code and shuffles few rows per task."""
    valid_entries = entries.filter(col("department").isNotNull())
    costs = with_labor_cost(
        valid_entries.groupBy("department").agg(sum_hours("hours").alias("hours")),
        salaries,
    )
    return costs.selectExpr(
        "department", "hours AS total_hours", "labor_cost AS total_labor_cost"
    )


def hours_share() -> Column:
    """Return a department's hours as a percentage of the total across departments."""
    return share("total_hours", F.sum("total_hours").over(Window.partitionBy())).alias(
        "hours_share"
    )


def rank_by_labor_cost(summary: DataFrame, rank_column: str = "position") -> DataFrame:
    """Rank the departments in the summary by descending labor cost."""
    return with_position(
        summary,
        [round_for_comparison("total_labor_cost").desc(), "department"],
        rank_column,
    )


def productivity(summary: DataFrame) -> DataFrame:
    """Compute each department's share of hours, output per hour and unit costs. Division by zero yields null."""
    ratios = summary.select(
        "department",
        "total_hours",
        "total_labor_cost",
        "hours_per_project",
        hours_share(),
        _projects_per_1000_hours().alias("projects_per_1000_hours"),
        try_divide("total_labor_cost", "num_projects").alias("cost_per_project"),
        try_divide("total_labor_cost", "total_hours").alias("cost_per_hour"),
    )
    return rank_by_labor_cost(ratios, "cost_rank")


def department_metrics(
    summary: DataFrame, overload_factor: float = Thresholds.overload_factor
) -> DataFrame:
    """Return one row with total labor cost, the overloaded count, and the costliest and most productive departments.

    The most productive department has the most projects per hour, and is ``Unknown`` if none has hours.
    """

    def top_department_by(metric: Column) -> Column:
        return min_by(
            "department", when(metric.isNotNull(), struct(-metric, "department"))
        )

    return _with_overload_flag(summary, overload_factor).agg(
        total("total_labor_cost").alias("total_labor_cost"),
        count_if("is_overloaded").alias("overloaded_count"),
        top_department_by(col("total_labor_cost")).alias("costliest_department"),
        coalesce(top_department_by(_projects_per_1000_hours()), lit(UNKNOWN)).alias(
            "most_productive_department"
        ),
    )


def _projects_per_1000_hours() -> Column:
    return try_divide(col("num_projects") * 1000.0, "total_hours")


def rank_departments(
    summary: DataFrame, names: Sequence[str] = ("hours", "projects", "hourly_cost")
) -> DataFrame:
    """Return each department's ``position`` and ``value`` in the named rankings, breaking ties by department name.

    ``hours`` and ``projects`` are ranked in descending order, ``hourly_cost`` in ascending order.
    """
    measures = {
        "hours": col("total_hours"),
        "projects": col("num_projects").cast("double"),
        "hourly_cost": try_divide("total_labor_cost", "total_hours"),
    }
    unpivoted = summary.unpivot(
        "department", [measures[name].alias(name) for name in names], "ranking", "value"
    )
    sort_sign = when(col("ranking") == "hourly_cost", 1).otherwise(-1)
    window = Window.partitionBy("ranking").orderBy(
        (round_for_comparison("value") * sort_sign).asc_nulls_last(), "department"
    )
    return unpivoted.select(
        "ranking", row_number().over(window).alias("position"), "department", "value"
    )


def overloaded(
    workload: DataFrame, factor: float = Thresholds.overload_factor
) -> DataFrame:
    """Return the departments that work on more than ``factor`` times the mean number of projects."""
    return (
        _with_overload_flag(workload, factor)
        .filter("is_overloaded")
        .select("department", "num_projects", "mean_projects")
    )


def _with_overload_flag(workload: DataFrame, factor: float) -> DataFrame:
    with_mean = workload.withColumn(
        "mean_projects", avg("num_projects").over(Window.partitionBy())
    )
    return with_mean.withColumn(
        "is_overloaded", col("num_projects") > col("mean_projects") * factor
    )


def efficiency(bookings: DataFrame, financials: DataFrame) -> DataFrame:
    """Rank departments by the unweighted mean profit per hour of the registered project codes they worked on."""
    scores = deduplicate_by_code(financials, "efficiency_score")
    mean_scores = (
        bookings.filter(col("department").isNotNull())
        .join(scores, "project_code", "left")
        .groupBy("department")
        .agg(
            count("efficiency_score").alias("projects"),
            coalesce(avg("efficiency_score"), lit(0.0)).alias("mean_efficiency"),
        )
    )
    return with_position(
        mean_scores, [round_for_comparison("mean_efficiency").desc(), "department"]
    )


def top_projects_per_department(
    bookings: DataFrame, salaries: DataFrame, financials: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each department's top registered project codes by hours, with their labor cost and profit."""
    projects = deduplicate_by_code(
        financials, "project_name", "status", "total_hours", "profit"
    )
    project_bookings = bookings.filter(col("department").isNotNull()).join(
        projects, "project_code"
    )
    top_projects = top_rows_per_group(
        project_bookings,
        ["department"],
        [round_for_comparison("hours").desc(), "project_code"],
        top_n,
    )
    return with_labor_cost(top_projects, salaries).select(
        "department",
        "position",
        "project_code",
        "project_name",
        "status",
        "hours",
        "labor_cost",
        when(col("total_hours") > 0, share("hours", "total_hours")).alias(
            "share_of_project"
        ),
        "profit",
    )


def profit_attribution(bookings: DataFrame, financials: DataFrame) -> DataFrame:
    """Allocate each project type's revenue and profit to departments in proportion to hours worked.

    Unattributed amounts go to the null department, so allocations sum to the portfolio total.
    Rows with a duplicate project code are aggregated first to avoid join fan-out.
    """
    code_totals = financials.groupBy("project_code", "project_type").agg(
        count("*").alias("project_count"),
        F.sum("contract_price").alias("revenue"),
        F.sum("profit").alias("profit"),
        F.max("total_hours").alias("total_hours"),
    )
    booked_hours = bookings.selectExpr(
        "project_code AS booked_code", "department", "hours"
    )
    has_hours = col("total_hours") > 0
    allocation_weight = when(has_hours, col("hours") / col("total_hours")).otherwise(
        1.0
    )
    return (
        code_totals.join(
            booked_hours,
            (col("project_code") == col("booked_code")) & has_hours,
            "left",
        )
        .groupBy("project_type", "department")
        .agg(
            F.sum("project_count").alias("project_count"),
            F.sum(allocation_weight * col("revenue")).alias("revenue"),
            F.sum(allocation_weight * col("profit")).alias("profit"),
        )
    )
