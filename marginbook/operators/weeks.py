"""Weekly timesheet aggregations, by raw week label and by calendar week."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    expr,
    lag,
    lead,
    least,
    lit,
    when,
)

from marginbook.functions.arithmetic import total
from marginbook.functions.dates import (
    resolve_month_day,
    month_and_day,
    utc_day,
    week_start,
)
from marginbook.operators.costing import sum_labor_cost, with_pay_rates
from marginbook.operators.ranking import with_position
from marginbook.operators.registers import labor_budgets
from marginbook.operators.timesheet import with_pushdown_barrier, tally

ON_TIME_DAYS = 13
MOVING_WEEKS = 4


def weekly_totals(week_codes: DataFrame) -> DataFrame:
    """Roll up totals per ``week`` and project code into weekly entries, hours and distinct code counts."""
    return (
        week_codes.filter(col("week").isNotNull())
        .groupBy("week")
        .agg(
            F.sum("entries").alias("entries"),
            F.sum("hours").alias("total_hours"),
            count("project_code").alias("active_projects"),
        )
    )


def weekly_activity(entries: DataFrame) -> DataFrame:
    """Return hours and active projects per ``week``, numbered in ``week`` order.

    Labels have no year and sort lexicographically. For calendar weeks, put a date in the ``week`` column first.
    """
    return numbered_weeks(tally(entries, "project_code", "week"))


def weekly_hours(entries: DataFrame) -> DataFrame:
    """Compute ``weekly_activity`` without project counts, which needs no codes and shuffles few rows per task."""
    totals = tally(entries, "week").filter(col("week").isNotNull())
    return with_position(totals.selectExpr("week", "hours AS total_hours"), ["week"])


def numbered_weeks(week_codes: DataFrame) -> DataFrame:
    """Compute ``weekly_activity`` from entries pre-aggregated by ``week`` and project code."""
    return with_position(weekly_totals(week_codes).drop("entries"), ["week"])


def with_label_date(df: DataFrame) -> DataFrame:
    """Resolve the ``week`` label to a ``label_date`` relative to ``received_on``, or null if it is not a valid date."""
    month_day = col("month_and_day")
    parsed = df.withColumn("month_and_day", month_and_day("week"))
    dated = parsed.withColumn(
        "label_date", resolve_month_day(month_day[0], month_day[1], col("received_on"))
    )
    return dated.drop("month_and_day")


def with_calendar_week(entries: DataFrame) -> DataFrame:
    """Add ``week_start``, the Monday of each entry's labeled week, even for late-arriving entries."""
    dated = with_label_date(entries.withColumn("received_on", utc_day("received_at")))
    return dated.withColumn("week_start", week_start("label_date"))


def lateness_by_department(
    entries: DataFrame, on_time_days: int = ON_TIME_DAYS
) -> DataFrame:
    """Count late and undated entries per department, and compute the arrival lag in days."""
    arrivals = tally(
        entries.withColumn("received_on", utc_day("received_at")),
        "department",
        "week",
        "received_on",
    )
    dated = with_label_date(arrivals.filter(col("department").isNotNull()))
    lag_days = datediff("received_on", "label_date")
    entry_count = col("entries")
    return dated.groupBy("department").agg(
        F.sum(entry_count).alias("entries"),
        total(when(lag_days.isNull(), entry_count)).alias("undated_entries"),
        total(when(lag_days > on_time_days, entry_count)).alias("late_entries"),
        total(when(lag_days > on_time_days, col("hours"))).alias("late_hours"),
        (
            F.sum(lag_days * entry_count)
            / F.sum(when(lag_days.isNotNull(), entry_count))
        ).alias("mean_lag_days"),
        F.max(lag_days).alias("max_lag_days"),
    )


def project_burn(
    entries: DataFrame, salaries: DataFrame, projects: DataFrame
) -> DataFrame:
    """Compute hours, labor cost, running totals and remaining profit per registered code and calendar week.

    ``remaining_profit`` is null for a code without a complete register row. The running totals process
    one row per week, regardless of how many entries a project has.
    """
    group_cols = ["project_code", "week_start"]
    entries_with_rates = with_pay_rates(with_calendar_week(entries), salaries)
    totals = entries_with_rates.groupBy(*group_cols).agg(
        F.sum("hours").alias("hours"), sum_labor_cost().alias("labor_cost")
    )
    weekly_costs = with_pushdown_barrier(totals, *group_cols).dropna(subset=group_cols)
    cumulative_window = Window.partitionBy("project_code").orderBy("week_start")
    cumulative_cost = F.sum("labor_cost").over(cumulative_window)
    return weekly_costs.join(labor_budgets(projects), "project_code").select(
        *weekly_costs.columns,
        F.sum("hours").over(cumulative_window).alias("cumulative_hours"),
        cumulative_cost.alias("cumulative_labor_cost"),
        (col("budget") - cumulative_cost).alias("remaining_profit"),
    )


def department_week_trends(entries: DataFrame) -> DataFrame:
    """Compute weekly hours and project counts over each department's active date range, with rolling four-week metrics.

    Distinct counts are not additive across weeks. Each active week of a project is therefore exploded
    into that week and the following ones, until it leaves the four-week window or the project's next
    active week begins. This counts each project exactly once per window.
    """
    totals = tally(
        with_calendar_week(entries), "department", "project_code", "week_start"
    )
    active_weeks = totals.dropna(subset=["department", "week_start"]).withColumnRenamed(
        "week_start", "worked_in"
    )
    next_active_week = lead("worked_in").over(
        Window.partitionBy("department", "project_code").orderBy("worked_in")
    )
    weeks_covered = least(
        lit(MOVING_WEEKS), (datediff(next_active_week, "worked_in") / 7).cast("int")
    )
    exploded = active_weeks.withColumn("weeks", weeks_covered).withColumn(
        "age", expr("explode(sequence(0, weeks - 1))")
    )

    is_active_week = col("age") == 0
    weekly_metrics = exploded.groupBy(
        "department", date_add("worked_in", col("age") * 7).alias("week_start")
    ).agg(
        F.sum(when(is_active_week, col("hours"))).alias("hours"),
        count(when(is_active_week, col("project_code"))).alias("active_projects"),
        count("project_code").alias("active_projects_4w"),
    )
    window = Window.partitionBy("department").orderBy("week_start")
    return _fill_missing_weeks(weekly_metrics).select(
        "department",
        "week_start",
        "hours",
        "active_projects",
        lag("hours").over(window).alias("previous_hours"),
        avg("hours")
        .over(window.rowsBetween(1 - MOVING_WEEKS, 0))
        .alias("mean_hours_4w"),
        "active_projects_4w",
    )


def _fill_missing_weeks(weekly_metrics: DataFrame) -> DataFrame:
    """Return every week up to each department's last week with hours, filling missing metrics with zero."""
    window = Window.partitionBy("department")
    week = col("week_start")
    gap_end = date_sub(lead(week).over(window.orderBy(week)), 7)
    spans = weekly_metrics.withColumns(
        {
            "span_end": coalesce(gap_end, week),
            "last_worked": F.max(when(col("hours").isNotNull(), week)).over(window),
        }
    ).filter(week <= col("last_worked"))
    filled = spans.withColumn(
        "days", expr("explode(sequence(0, datediff(span_end, week_start), 7))")
    )
    metric_cols = [
        coalesce(when(col("days") == 0, col(metric)), lit(0)).alias(metric)
        for metric in ("hours", "active_projects", "active_projects_4w")
    ]
    return filled.select(
        "department", date_add(week, col("days")).alias("week_start"), *metric_cols
    )
