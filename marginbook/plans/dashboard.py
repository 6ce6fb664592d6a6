"""Build the tables for the six dashboard pages from a single set of financials."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from marginbook.operators import charts, departments, trends, weeks
from marginbook.plans.books import Books
from marginbook.plans.summaries import Summaries, take_top_n
from marginbook.session import run_once, run_concurrently
from marginbook.sources.sinks import write_table

Chart = tuple[str, str]


def write_dashboard(
    books: Books, summaries: Summaries, dept_summary: DataFrame, folder: str
) -> dict[Chart, DataFrame]:
    """Write each chart's table to ``dashboard/<page>/<table>`` and return the tables keyed by page and name.

    The financials in ``summaries`` and the timesheet aggregates in ``books`` must be materialized.
    """
    financials = summaries.financials
    with_outlier_bounds = run_once(partial(charts.with_fences, financials))
    builders: dict[Chart, Callable[[], DataFrame]] = {
        ("main", "margin_box_stats"): lambda: charts.margin_box_stats(
            with_outlier_bounds()
        ),
        ("main", "top_profit"): lambda: take_top_n(summaries.top_profits()),
        ("main", "revenue_vs_cost"): partial(charts.revenue_vs_cost, financials),
        ("main", "department_efficiency"): partial(
            departments.efficiency, books.bookings, financials
        ),
        ("main", "margin_outliers"): lambda: charts.margin_outliers(
            with_outlier_bounds()
        ),
        ("profitability", "profit_histogram"): partial(
            charts.profit_histogram, financials
        ),
        ("profitability", "type_comparison"): summaries.types,
        ("profitability", "largest_losses"): lambda: take_top_n(summaries.losses()),
        ("efficiency", "efficiency_points"): partial(
            charts.efficiency_points, financials
        ),
        ("efficiency", "efficiency_trend"): partial(
            trends.efficiency_trend, financials
        ),
        ("departments", "department_productivity"): partial(
            departments.productivity, dept_summary
        ),
        ("status", "status_breakdown"): summaries.statuses,
        ("time_series", "weekly_activity"): partial(
            weeks.numbered_weeks, books.week_codes
        ),
    }

    def write_chart(page: str, name: str) -> DataFrame:
        return write_table(builders[page, name](), f"{folder}/dashboard/{page}/{name}")

    return dict(
        zip(
            builders,
            run_concurrently(
                books.spark, [partial(write_chart, *chart) for chart in builders]
            ),
        )
    )
