"""Labor cost queries, from individual timesheet entries to project-level financials."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from marginbook.operators import costing, crosstabs, quality, timesheet, weeks
from marginbook.plans.books import Source, open_books
from marginbook.plans.incremental import WorkloadStore, merge_by_month
from marginbook.queries.common import PROJECT_ID_COLUMNS
from marginbook.sources.schemas import SHEET_POSITION
from marginbook.sources.scratch import new_scratch_path

WORKLOAD_COLUMNS = (
    "project_code",
    "entries",
    "total_hours",
    "labor_cost",
    "num_departments",
    "num_tasks",
)


def hourly_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Return the hourly rate, entry count and hours for each department in the salary table."""
    books = open_books(spark, source)
    department_totals = timesheet.tally(books.entries, "department").drop("tasks")
    rates = costing.with_hourly_rate(books.salaries).drop("hours_per_year")
    return rates.join(department_totals, "department", "left").fillna(
        0, ["entries", "hours"]
    )


def costed_timesheet(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each entry's labor cost at its department's rate, falling back to the mean rate."""
    books = open_books(spark, source)
    return costing.with_labor_cost(books.entries, books.salaries).select(
        *SHEET_POSITION,
        "project_code",
        "department",
        "hours",
        "hourly_rate",
        "rate_is_fallback",
        "labor_cost"
    )


def project_workload(spark: SparkSession, source: Source) -> DataFrame:
    """Return the workload per project code in the timesheet, flagging whether the code is registered."""
    books = open_books(spark, source).share_bookings()
    return quality.with_registration(
        books.workload, books.projects(status=False)
    ).select(*WORKLOAD_COLUMNS, "registered")


def project_labor_cost(spark: SparkSession, source: Source) -> DataFrame:
    """Return the labor cost per project code in the timesheet."""
    return open_books(spark, source).workload.select("project_code", "labor_cost")


def project_profit(spark: SparkSession, source: Source) -> DataFrame:
    """Break down each project's contract price into purchase cost, labor cost and profit."""
    financials = open_books(spark, source).financials(status=False)
    return financials.select(
        *PROJECT_ID_COLUMNS,
        "contract_price",
        "purchase_cost",
        "labor_cost",
        "total_cost",
        "profit"
    )


def capped_margin(spark: SparkSession, source: Source) -> DataFrame:
    """Return each project's profit as a percentage of its price, clamped to [-200, 200]."""
    financials = open_books(spark, source).financials(status=False)
    return financials.select(
        *PROJECT_ID_COLUMNS, "contract_price", "profit", "profit_margin"
    )


def per_hour_metrics(spark: SparkSession, source: Source) -> DataFrame:
    """Return each project's profit, price and cost per hour worked."""
    financials = open_books(spark, source).financials(status=False)
    return financials.select(
        *PROJECT_ID_COLUMNS, "total_hours", *costing.HOURLY_METRICS
    )


def labor_cost_cube(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate entries, hours, cost and projects by type, status and department, with all subtotals."""
    books = open_books(spark, source)
    return crosstabs.labor_cost_cube(books.bookings, books.salaries, books.projects())


def stage_costs(spark: SparkSession, source: Source) -> DataFrame:
    """Break down each project type's hours and labor cost by work stage."""
    books = open_books(spark, source)
    return crosstabs.stage_costs(
        books.entries, books.salaries, books.projects(status=False)
    )


def project_burn(spark: SparkSession, source: Source) -> DataFrame:
    """Return cumulative labor cost and remaining profit by week for each registered project code."""
    books = open_books(spark, source)
    return weeks.project_burn(
        books.entries, books.salaries, books.projects(status=False)
    )


def workload_incremental_merge(
    spark: SparkSession,
    source: Source,
    cutoff: date = date(2024, 7, 1),
    output_dir: str | None = None,
) -> DataFrame:
    """Store the workload up to ``cutoff``, incrementally merge each later month's entries, and return the result."""
    books = open_books(spark, source)
    store = WorkloadStore(spark, output_dir or new_scratch_path(spark, "workload"))
    return merge_by_month(books.entries, books.salaries, store, cutoff).select(
        *WORKLOAD_COLUMNS, "last_received_at", "action"
    )
