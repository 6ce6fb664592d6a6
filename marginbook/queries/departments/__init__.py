"""Department queries: totals, comparisons, rankings and collaboration."""

from pyspark.sql import DataFrame, SparkSession

from marginbook.operators import costing, crosstabs, departments, weeks
from marginbook.plans.books import Source, open_books
from marginbook.queries.common import run_folder
from marginbook.sources.scratch import materialize
from marginbook.sources.sinks import write_table


def department_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize hours, projects, tasks, pay and labor cost for each department with timesheet entries."""
    return open_books(spark, source).department_summary()


def department_pay(spark: SparkSession, source: Source) -> DataFrame:
    """Return the salary and pay rate of each department with entries, flagging fallback values."""
    books = open_books(spark, source)
    pay_rates = costing.with_pay_rates(
        books.entries.select("department").dropna().distinct(), books.salaries
    )
    return pay_rates.drop("hours_per_year")


def department_ratios(spark: SparkSession, source: Source) -> DataFrame:
    """Return each department's labor cost, hours per project and hours per task."""
    summary = department_summary(spark, source)
    return summary.select(
        "department", "total_labor_cost", "hours_per_project", "hours_per_task"
    )


def department_productivity(spark: SparkSession, source: Source) -> DataFrame:
    """Compare departments by share of hours, projects per 1,000 hours and unit costs."""
    return departments.productivity(department_summary(spark, source))


def _load_department_costs(spark: SparkSession, source: Source) -> DataFrame:
    books = open_books(spark, source)
    return departments.department_costs(books.entries, books.salaries)


def department_hours_share(spark: SparkSession, source: Source) -> DataFrame:
    """Return each department's share of total department hours."""
    return _load_department_costs(spark, source).select(
        "department", "total_hours", departments.hours_share()
    )


def departments_by_labor_cost(spark: SparkSession, source: Source) -> DataFrame:
    """Rank departments by labor cost, descending."""
    ranked = departments.rank_by_labor_cost(_load_department_costs(spark, source))
    return ranked.select("position", "department", "total_labor_cost")


def most_productive_department(spark: SparkSession, source: Source) -> DataFrame:
    """Return the department with the most projects per hour worked."""
    metrics = departments.department_metrics(department_summary(spark, source))
    return metrics.selectExpr("most_productive_department AS department")


def rank_by_hours(spark: SparkSession, source: Source) -> DataFrame:
    """Rank departments by total hours, descending."""
    return departments.rank_departments(
        _load_department_costs(spark, source), ["hours"]
    ).drop("ranking")


def rank_by_projects(spark: SparkSession, source: Source) -> DataFrame:
    """Rank departments by number of distinct project codes, descending."""
    return departments.rank_departments(
        department_summary(spark, source), ["projects"]
    ).drop("ranking")


def rank_by_hourly_cost(spark: SparkSession, source: Source) -> DataFrame:
    """Rank departments by labor cost per hour, ascending."""
    return departments.rank_departments(
        _load_department_costs(spark, source), ["hourly_cost"]
    ).drop("ranking")


def overloaded_departments(spark: SparkSession, source: Source) -> DataFrame:
    """Return departments whose project count is well above the mean."""
    return departments.overloaded(
        departments.department_workload(open_books(spark, source).bookings)
    )


def department_efficiency(spark: SparkSession, source: Source) -> DataFrame:
    """Rank departments by the mean profit per hour of the projects they worked on."""
    books = open_books(spark, source).share_bookings()
    return departments.efficiency(books.bookings, books.financials(status=False))


def department_top_projects(
    spark: SparkSession, source: Source, count: int = 10
) -> DataFrame:
    """Return each department's top registered projects by hours, with their profitability."""
    books = open_books(spark, source).share_bookings()
    return departments.top_projects_per_department(
        books.bookings, books.salaries, books.financials(), count
    )


def department_profit_attribution(spark: SparkSession, source: Source) -> DataFrame:
    """Allocate revenue and profit to departments in proportion to hours, preserving portfolio totals."""
    books = open_books(spark, source).share_bookings()
    return departments.profit_attribution(
        books.bookings, books.financials(status=False)
    )


def department_collaboration(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize shared projects and their hours for each department pair with a project in common."""
    return crosstabs.collaboration(open_books(spark, source).bookings)


def department_week_trends(spark: SparkSession, source: Source) -> DataFrame:
    """Return hours and project counts by department and calendar week, with four-week rolling metrics."""
    return weeks.department_week_trends(open_books(spark, source).entries)


def hours_matrix(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Write the project-by-department hours matrix and its legend, and return the nonzero cells."""
    bookings = materialize(open_books(spark, source).bookings.drop("entries", "tasks"))
    with run_folder(spark, output_dir) as run_dir:
        matrix = write_table(
            crosstabs.hours_matrix(bookings), f"{run_dir}/hours_matrix"
        )
        write_table(crosstabs.matrix_legend(matrix), f"{run_dir}/hours_matrix_legend")
    return crosstabs.matrix_cells(matrix)
