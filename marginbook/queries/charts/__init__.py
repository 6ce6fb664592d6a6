"""Queries that provide the data for the dashboard charts."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from marginbook.operators import charts, trends, weeks
from marginbook.operators.costing import PROJECT_METRIC_COLUMNS, PROJECT_LABEL_COLUMNS
from marginbook.plans.books import Source, open_books
from marginbook.plans.dashboard import write_dashboard
from marginbook.plans.summaries import Summaries
from marginbook.queries.common import PROJECT_ID_COLUMNS, run_folder


def weekly_activity(spark: SparkSession, source: Source) -> DataFrame:
    """Return hours worked and the active project count per week label."""
    return weeks.weekly_activity(open_books(spark, source).entries)


def weekly_hours(spark: SparkSession, source: Source) -> DataFrame:
    """Return hours worked per week label."""
    return weeks.weekly_hours(open_books(spark, source).entries)


def weekly_active_projects(spark: SparkSession, source: Source) -> DataFrame:
    """Count distinct project codes per week label."""
    return weekly_activity(spark, source).drop("total_hours")


def profit_histogram(spark: SparkSession, source: Source, bins: int = 30) -> DataFrame:
    """Count projects in equal-width profit bins."""
    return charts.profit_histogram(
        open_books(spark, source).stored_financials("profit"), bins
    )


def margin_box_stats(spark: SparkSession, source: Source) -> DataFrame:
    """Return the margin quartiles, whiskers and outlier count for each project type."""
    margins = open_books(spark, source).stored_financials(
        "project_type", "profit_margin"
    )
    return charts.margin_box_stats(charts.with_fences(margins))


def margin_outliers(spark: SparkSession, source: Source) -> DataFrame:
    """Return projects whose margin is an outlier for their project type."""
    margins = open_books(spark, source).stored_financials(
        *PROJECT_ID_COLUMNS, "profit_margin"
    )
    return charts.margin_outliers(charts.with_fences(margins))


def revenue_vs_cost(spark: SparkSession, source: Source) -> DataFrame:
    """Return each project's price and cost, with the endpoint of the break-even line."""
    metric_columns = ("total_cost", "contract_price", "profit_margin")
    return charts.revenue_vs_cost(
        open_books(spark, source).stored_financials(
            *PROJECT_ID_COLUMNS, *metric_columns
        )
    )


def efficiency_points(spark: SparkSession, source: Source) -> DataFrame:
    """Return each project's hours and profit per hour as scatter points sized by price."""
    metric_columns = (
        "total_hours",
        "efficiency_score",
        "profit_margin",
        "contract_price",
    )
    return charts.efficiency_points(
        open_books(spark, source).stored_financials(
            *PROJECT_ID_COLUMNS, *metric_columns
        )
    )


def efficiency_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Fit a least-squares regression of profit per hour on hours."""
    return trends.efficiency_trend(open_books(spark, source).financials(status=False))


def robust_efficiency_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Fit a regression of profit per hour on hours that is robust to outliers."""
    points = open_books(spark, source).stored_financials(
        "total_hours", "efficiency_score"
    )
    return trends.robust_efficiency_trend(points)


def scatter_sample(spark: SparkSession, source: Source, size: int = 500) -> DataFrame:
    """Return a deterministic sample, stratified by type and status, that is small enough for a scatter plot."""
    metric_columns = (
        "contract_price",
        "total_cost",
        "total_hours",
        "profit_margin",
        "efficiency_score",
    )
    financials = open_books(spark, source).stored_financials(
        *PROJECT_ID_COLUMNS, "status", *metric_columns
    )
    return charts.stratified_sample(financials, size).select(
        *financials.columns, "stratum_rows", "weight"
    )


def dashboard_export(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Write all chart tables and return each table's dashboard page and row count."""
    books = open_books(spark, source).store_tallies()
    financials = books.stored_financials(
        *PROJECT_LABEL_COLUMNS, *PROJECT_METRIC_COLUMNS
    )
    with run_folder(spark, output_dir) as folder:
        tables = write_dashboard(
            books, Summaries(financials), books.department_summary(), folder
        )
    row_counts = (
        table.agg(
            lit(name).alias("chart_table"),
            lit(page).alias("page"),
            count("*").alias("row_count"),
        )
        for (page, name), table in tables.items()
    )
    return reduce(DataFrame.union, row_counts)
