"""Portfolio profitability and efficiency queries, using recorded amounts by default."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from marginbook.operators import portfolio
from marginbook.operators.costing import PROJECT_LABEL_COLUMNS
from marginbook.plans import analyses
from marginbook.plans.books import Source, open_books
from marginbook.plans.summaries import Summaries
from marginbook.queries.common import PROJECT_ID_COLUMNS

RANKING_COLUMNS = ("position", "project_code", "project_name")


def efficiency_analysis(spark: SparkSession, source: Source) -> DataFrame:
    """Profit per hour: best and worst projects, statistics by type and status, and the distribution."""
    metric_columns = ("efficiency_score", "profit", "total_hours")
    financials = open_books(spark, source).stored_financials(
        *PROJECT_LABEL_COLUMNS, *metric_columns
    )
    return analyses.unpivot_sections(
        analyses.efficiency_analysis(
            financials, portfolio.efficiency_distribution(financials)
        )
    )


def profitability_analysis(spark: SparkSession, source: Source) -> DataFrame:
    """Analyze profit: totals, the twenty largest profits and losses, profit by type and margin by status."""
    metric_columns = ("contract_price", "total_cost", "profit", "profit_margin")
    financials = open_books(spark, source).stored_financials(
        *PROJECT_LABEL_COLUMNS, *metric_columns
    )
    return analyses.unpivot_sections(
        analyses.profitability_analysis(Summaries(financials))
    )


def portfolio_slice(
    spark: SparkSession,
    source: Source,
    project_types: Sequence[str] = ("ISS",),
    statuses: Sequence[str] = ("In Progress",),
) -> DataFrame:
    """Return financials for each requested project type and each requested status, labeled by ``slice``."""
    slices = portfolio.portfolio_slices(
        open_books(spark, source).financials(), project_types, statuses
    )
    metric_columns = ("contract_price", "total_hours", "labor_cost", "total_cost")
    return slices.select(
        "slice",
        *PROJECT_LABEL_COLUMNS,
        *metric_columns,
        "profit",
        "profit_margin",
        "efficiency_score"
    )


def known_status_projects(spark: SparkSession, source: Source) -> DataFrame:
    """Return profit and margin for projects with a known status."""
    projects = portfolio.filter_known_status(open_books(spark, source).financials())
    return projects.select(*PROJECT_ID_COLUMNS, "status", "profit", "profit_margin")


def profit_class(spark: SparkSession, source: Source) -> DataFrame:
    """Classify each project as profitable, loss-making or break-even."""
    financials = open_books(spark, source).financials(status=False)
    return financials.select(
        *PROJECT_ID_COLUMNS, "profit", portfolio.profit_class().alias("profit_class")
    )


def overall_profitability(spark: SparkSession, source: Source) -> DataFrame:
    """Return portfolio revenue, cost, profit and weighted margin, with project counts by profit class."""
    return portfolio.overall_profitability(
        open_books(spark, source).financials(status=False)
    )


def financial_highlights(spark: SparkSession, source: Source) -> DataFrame:
    """Return project hours, mean price, and department labor cost with its share of total cost."""
    books = open_books(spark, source).share_bookings()
    return analyses.financial_highlights(
        books.financials(status=False), books.department_summary()
    )


def labor_cost_share(spark: SparkSession, source: Source) -> DataFrame:
    """Return total department labor cost as a percentage of total project cost."""
    return financial_highlights(spark, source).select("labor_cost_percentage")


def metric_by_type(
    spark: SparkSession, source: Source, metric: str = "efficiency_score"
) -> DataFrame:
    """Return a metric's mean, standard deviation, min, max and count for each project type."""
    return portfolio.metric_by_type(
        open_books(spark, source).financials(status=False), metric
    )


def metric_by_status(
    spark: SparkSession, source: Source, metric: str = "efficiency_score"
) -> DataFrame:
    """Return a metric's mean, standard deviation, min, max and count for each known status."""
    return portfolio.metric_by_status(open_books(spark, source).financials(), metric)


def efficiency_distribution(spark: SparkSession, source: Source) -> DataFrame:
    """Return the mean, standard deviation and exact percentiles of profit per hour."""
    return portfolio.efficiency_distribution(
        open_books(spark, source).stored_financials("efficiency_score")
    )


def type_comparison(spark: SparkSession, source: Source) -> DataFrame:
    """Compare GS and ISS projects and flag the more profitable type."""
    return portfolio.type_comparison(open_books(spark, source).financials(status=False))


def profit_by_type(spark: SparkSession, source: Source) -> DataFrame:
    """Return total profit by project type."""
    return type_comparison(spark, source).select("project_type", "total_profit")


def best_project_type(spark: SparkSession, source: Source) -> DataFrame:
    """Return the project type with the higher total profit, if both types are present."""
    return portfolio.best_project_type(
        open_books(spark, source).financials(status=False)
    )


def status_breakdown(spark: SparkSession, source: Source) -> DataFrame:
    """GS projects by status: counts, totals, means, shares and the ranking by margin."""
    return portfolio.status_breakdown(open_books(spark, source).financials())


def status_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Return count, revenue, profit, hours and means for GS projects by status."""
    return portfolio.status_totals(open_books(spark, source).financials())


def status_profit(spark: SparkSession, source: Source) -> DataFrame:
    """Return total profit, mean profit and mean margin for GS projects by status."""
    return status_totals(spark, source).drop("total_revenue", "total_hours")


def status_shares(spark: SparkSession, source: Source) -> DataFrame:
    """Return each status's share of GS project count and revenue."""
    return status_breakdown(spark, source).select(
        "status", "project_count", "project_share", "revenue_share"
    )


def margin_by_status(spark: SparkSession, source: Source) -> DataFrame:
    """Rank known statuses by mean margin."""
    return portfolio.filter_known_status(status_breakdown(spark, source)).select(
        "margin_rank", "status", "mean_margin"
    )


def success_rate(spark: SparkSession, source: Source) -> DataFrame:
    """Return successful projects as a percentage of GS projects with a known status."""
    return open_books(spark, source).gs_projects.agg(portfolio.success_rate())


def failure_rate(spark: SparkSession, source: Source) -> DataFrame:
    """Return failed projects as a percentage of all GS projects."""
    return open_books(spark, source).gs_projects.agg(portfolio.failure_rate())


def _with_metric(ranked: DataFrame, metric: str) -> DataFrame:
    return ranked.select(
        *RANKING_COLUMNS, *dict.fromkeys([metric, "profit", "total_hours"])
    )


def top_projects(
    spark: SparkSession,
    source: Source,
    metric: str = "efficiency_score",
    count: int = 10,
) -> DataFrame:
    """Return the top ``count`` projects by ``metric``."""
    financials = open_books(spark, source).financials(status=False)
    return _with_metric(portfolio.top_projects(financials, metric, count), metric)


def bottom_projects(
    spark: SparkSession,
    source: Source,
    metric: str = "efficiency_score",
    count: int = 10,
) -> DataFrame:
    """Return the bottom ``count`` projects by ``metric``."""
    financials = open_books(spark, source).financials(status=False)
    return _with_metric(portfolio.bottom_projects(financials, metric, count), metric)


def top_by_profit(spark: SparkSession, source: Source, count: int = 10) -> DataFrame:
    """Return the top ``count`` projects by profit net of labor cost."""
    ranked = portfolio.top_projects(
        open_books(spark, source).financials(status=False), "profit", count
    )
    return ranked.select(*RANKING_COLUMNS, "profit", "profit_margin", "total_hours")


def most_profitable(spark: SparkSession, source: Source, count: int = 20) -> DataFrame:
    """Return the most profitable projects, including margin and status."""
    ranked = portfolio.most_profitable(open_books(spark, source).financials(), count)
    return ranked.select(*RANKING_COLUMNS, "profit", "profit_margin", "status")


def largest_losses(spark: SparkSession, source: Source, count: int = 20) -> DataFrame:
    """Return the projects with the largest losses, including margin and status."""
    ranked = portfolio.largest_losses(open_books(spark, source).financials(), count)
    return ranked.select(*RANKING_COLUMNS, "profit", "profit_margin", "status")


def top_performer(spark: SparkSession, source: Source) -> DataFrame:
    """Return the project with the highest profit."""
    financials = open_books(spark, source).financials(status=False)
    return financials.agg(portfolio.top_performer()).dropna().select("top_performer.*")


def biggest_concern(spark: SparkSession, source: Source) -> DataFrame:
    """Return the project with the lowest profit."""
    financials = open_books(spark, source).financials(status=False)
    return (
        financials.agg(portfolio.biggest_concern()).dropna().select("biggest_concern.*")
    )
