"""Sensitivity of reported profit to its underlying assumptions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from marginbook.operators import assumptions
from marginbook.plans.books import Source, open_books
from marginbook.plans.portfolio_job import imputed_financials
from marginbook.queries.common import PROJECT_ID_COLUMNS
from marginbook.sources.scratch import materialize


def overhead_allocation(spark: SparkSession, source: Source) -> DataFrame:
    """Return each project's profit after allocating overhead (labor not booked to a registered project)."""
    books = open_books(spark, source).store_bookings()
    rates = materialize(
        assumptions.overhead_rates(
            books.bookings, books.salaries, books.projects(status=False)
        )
    )
    allocated_df = assumptions.with_overhead(
        books.financials(status=False), books.bookings, rates
    )
    return allocated_df.select(
        *PROJECT_ID_COLUMNS, "labor_cost", "profit", "overhead_cost", "loaded_profit"
    )


def salary_sensitivity(
    spark: SparkSession,
    source: Source,
    pay_changes: Sequence[int] = assumptions.PAY_CHANGES,
) -> DataFrame:
    """Return profit, margin and loss count per project type for each percentage change in all salaries."""
    return assumptions.salary_sensitivity(
        open_books(spark, source).financials(status=False), pay_changes
    )


def imputation_impact(spark: SparkSession, source: Source) -> DataFrame:
    """Measure how much of the main job's revenue and profit comes from projects with an imputed price or cost."""
    return assumptions.imputation_impact(imputed_financials(open_books(spark, source)))
