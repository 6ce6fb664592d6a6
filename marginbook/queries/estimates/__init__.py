"""Approximate percentiles, distinct counts and heavy hitters using bounded-memory sketches."""

from pyspark.sql import DataFrame, SparkSession

from marginbook.operators import sketches
from marginbook.plans.books import Source, open_books
from marginbook.queries.common import run_folder
from marginbook.sources.sinks import write_table


def approx_efficiency_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Return approximate percentiles of profit per hour, by project type and overall."""
    return sketches.efficiency_percentiles(
        open_books(spark, source).financials(status=False)
    )


def approx_active_projects(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the number of distinct project codes by department and week, with all subtotals."""
    return sketches.active_projects(open_books(spark, source).entries)


def approx_busiest_projects(
    spark: SparkSession, source: Source, min_share: float = 0.001
) -> DataFrame:
    """Return heavy-hitter project codes and their estimated counts, ignoring entries without a code."""
    return sketches.busiest_projects(open_books(spark, source).entries, min_share)


def approx_period_projects(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Write one sketch per report date and merge them to estimate project counts by day, month and quarter."""
    daily_sketches = sketches.daily_sketches(
        open_books(spark, source).dated("project_snapshots")
    )
    with run_folder(spark, output_dir) as run_dir:
        return sketches.estimate_projects_by_period(
            write_table(daily_sketches, f"{run_dir}/daily_sketches")
        )
