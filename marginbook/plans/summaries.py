"""Small summaries of project financials shared by multiple reports and charts."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from marginbook.operators import portfolio
from marginbook.session import run_once

# Maximum length of a profit or loss ranking in any output. Shorter rankings are derived from the top N.
TOP_N = 20


class Summaries:
    """Lazily built totals, top-N rankings and breakdowns of ``financials``.

    If ``shared`` is true, each summary is computed once and cached for all callers. Each has
    at most ``TOP_N`` rows, regardless of the number of projects.
    """

    def __init__(self, financials: DataFrame, shared: bool = False):
        def make_lazy_summary(
            operator: Callable[..., DataFrame], *args: object
        ) -> Callable[[], DataFrame]:
            compute = partial(operator, financials, *args)
            return run_once(lambda: _materialize(compute())) if shared else compute

        self.financials = financials
        self.overall = make_lazy_summary(portfolio.overall_profitability)
        self.distribution = make_lazy_summary(portfolio.efficiency_distribution)
        self.types = make_lazy_summary(portfolio.type_comparison)
        self.statuses = make_lazy_summary(portfolio.status_breakdown)
        self.top_profits = make_lazy_summary(portfolio.top_projects, "profit", TOP_N)
        self.losses = make_lazy_summary(portfolio.largest_losses, TOP_N)


def take_top_n(ranked_df: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` rows by ``position``."""
    return ranked_df.filter(col("position") <= n)


def _materialize(summary: DataFrame) -> DataFrame:
    """Collect a small summary to the driver and recreate it as a single-partition local DataFrame."""
    return summary.sparkSession.createDataFrame(
        summary.toArrow(), summary.schema
    ).coalesce(1)
