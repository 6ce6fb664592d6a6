"""Labor cost, profit and margin calculations for projects."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    isnull,
    lit,
)

from marginbook.functions.arithmetic import (
    as_column,
    clip,
    safe_percent,
    safe_divide,
    sum_hours,
)
from marginbook.operators.joins import lookup_join
from marginbook.operators.timesheet import with_pushdown_barrier
from marginbook.settings import HOURS_PER_YEAR, REGISTER_ORDER

MARGIN_LIMIT = 200.0
BROADCAST_BYTES = 16 * 2**20

WORKLOAD_COLUMNS = ("total_hours", "num_departments", "num_tasks")
HOURLY_METRICS = {
    "efficiency_score": "profit",
    "revenue_per_hour": "contract_price",
    "cost_per_hour": "total_cost",
}
PROJECT_LABEL_COLUMNS = (*REGISTER_ORDER, "project_code", "project_name", "status")
PROJECT_METRIC_COLUMNS = (
    "contract_price",
    "purchase_cost",
    *WORKLOAD_COLUMNS,
    "labor_cost",
    "total_cost",
    "profit",
    "profit_margin",
    *HOURLY_METRICS,
)


def with_hourly_rate(salaries: DataFrame) -> DataFrame:
    """Add ``hourly_rate``: ``annual_salary`` divided by ``hours_per_year``, which defaults to 2,080."""
    if "hours_per_year" not in salaries.columns:
        salaries = salaries.withColumn("hours_per_year", lit(HOURS_PER_YEAR))
    return salaries.withColumn(
        "hourly_rate", col("annual_salary") / col("hours_per_year")
    )


def with_pay_rates(rows: DataFrame, salaries: DataFrame) -> DataFrame:
    """Add the ``annual_salary``, ``hours_per_year`` and ``hourly_rate`` of each row's department.

    Unmatched or null departments fall back to the mean salary and are flagged by ``rate_is_fallback``.
    The salary table's size is estimated eagerly, and it is broadcast if small. Spark may lack size
    statistics for it and would then shuffle every entry by department into a few skewed partitions.
    """
    salaries = with_hourly_rate(salaries)
    agg_exprs = (
        "sum(octet_length(department) + 32)",
        "avg(annual_salary)",
        "max(hours_per_year)",
    )
    size_bytes, mean_salary, hours_per_year = salaries.selectExpr(*agg_exprs).first()
    lookup = salaries.select("department", "annual_salary")
    joined = rows.join(
        broadcast(lookup) if (size_bytes or 0) <= BROADCAST_BYTES else lookup,
        "department",
        "left",
    )
    pay_columns = {
        "rate_is_fallback": isnull("annual_salary"),
        "annual_salary": coalesce("annual_salary", lit(mean_salary)),
        "hours_per_year": lit(hours_per_year or HOURS_PER_YEAR),
    }
    return with_hourly_rate(joined.withColumns(pay_columns))


def with_labor_cost(rows: DataFrame, salaries: DataFrame) -> DataFrame:
    """Apply ``with_pay_rates`` to raw or aggregated entries and add the ``labor_cost`` of their ``hours``."""
    return with_pay_rates(rows, salaries).withColumn(
        "labor_cost", col("hours") * col("hourly_rate")
    )


def sum_labor_cost(hours: Column | str = "hours") -> Column:
    """Return an aggregate expression for total labor cost over ``with_pay_rates`` output.

    Hours times salary is usually an integer, so dividing once at the end keeps the sum exact.
    """
    return coalesce(
        F.sum(as_column(hours) * col("annual_salary")) / F.max("hours_per_year"),
        lit(0.0),
    )


def project_workload(
    entries: DataFrame, salaries: DataFrame | None = None, scope: Sequence[str] = ()
) -> DataFrame:
    """Aggregate entries, hours, departments and tasks per project code, plus labor cost if salaries are given.

    Entries are partially aggregated within each Spark task, so a skewed code adds no extra cost.
    This takes one shuffle, and a second only if ``num_departments`` is used.
    """
    counts = {
        "entries": count("*"),
        "num_departments": count_distinct("department"),
        "num_tasks": count("task"),
    }
    return _aggregate_by_code(entries, counts, salaries, scope)


def workload_from_bookings(
    bookings: DataFrame, salaries: DataFrame | None = None, scope: Sequence[str] = ()
) -> DataFrame:
    """Compute ``project_workload`` from bookings, for jobs that already need them for department metrics."""
    counts = {
        "entries": F.sum("entries"),
        "num_departments": count("department"),
        "num_tasks": F.sum("tasks"),
    }
    return _aggregate_by_code(bookings, counts, salaries, scope)


def _aggregate_by_code(
    rows: DataFrame,
    counts: Mapping[str, Column],
    salaries: DataFrame | None,
    scope: Sequence[str],
) -> DataFrame:
    measures = {**counts, "total_hours": sum_hours("hours")}
    if salaries is not None:
        rows = with_pay_rates(rows, salaries)
        measures["labor_cost"] = sum_labor_cost()
    totals = rows.groupBy(*scope, "project_code").agg(
        *(measure.alias(name) for name, measure in measures.items())
    )
    return with_pushdown_barrier(totals, "project_code").filter(
        "project_code IS NOT NULL"
    )


def with_workload(
    projects: DataFrame, workload: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Join each project to the full workload of its code, filling zeros for codes with no bookings."""
    keys = [*scope, "project_code"]
    return lookup_join(projects, workload, keys).fillna(
        0, [name for name in workload.columns if name not in keys]
    )


def with_profit(projects: DataFrame) -> DataFrame:
    """Add ``total_cost`` (purchases plus labor) and ``profit`` (contract price minus total cost)."""
    total_cost = col("purchase_cost") + col("labor_cost")
    return projects.withColumns(
        {"total_cost": total_cost, "profit": col("contract_price") - total_cost}
    )


def with_margin(projects: DataFrame) -> DataFrame:
    """Add ``profit_margin`` as a percentage of price, clipped so that tiny prices do not distort averages."""
    margin = clip(safe_percent("profit", "contract_price"), -MARGIN_LIMIT, MARGIN_LIMIT)
    return projects.withColumn("profit_margin", margin)


def with_hourly_metrics(projects: DataFrame) -> DataFrame:
    """Add profit, price and cost per hour worked. Profit per hour is the ``efficiency_score``."""
    return projects.withColumns(
        {
            metric: safe_divide(amount, "total_hours")
            for metric, amount in HOURLY_METRICS.items()
        }
    )


def compute_project_financials(projects: DataFrame) -> DataFrame:
    """Compute financials for projects that already have price, purchase cost, ``total_hours`` and ``labor_cost``."""
    return (
        projects.transform(with_profit)
        .transform(with_margin)
        .transform(with_hourly_metrics)
    )


def project_financials(
    projects: DataFrame, workload: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Compute each project's hours, cost, profit, margin and hourly metrics from its recorded amounts."""
    return compute_project_financials(with_workload(projects, workload, scope))
