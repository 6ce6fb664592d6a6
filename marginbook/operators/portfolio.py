"""Compute totals, statistics and top-N rankings over project financials.

Register rows are not deduplicated, so a duplicate code counts once per row. "Weighted margin" is total
profit divided by total revenue; "mean margin" is the unweighted mean of the clamped project margins.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    asc_nulls_last,
    avg,
    col,
    count_if,
    desc,
    explode,
    expr,
    lead,
    least,
    lit,
    min_by,
    row_number,
    stddev_samp,
    struct,
    when,
)

from marginbook.functions.arithmetic import (
    round_for_comparison,
    safe_percent,
    round_half_even,
    share,
    total,
)
from marginbook.operators.percentiles import exact_percentiles
from marginbook.operators.ranking import number_rows, top_rows
from marginbook.settings import PROJECT_TYPES, REGISTER_ORDER, STATUSES, UNKNOWN

DISTRIBUTION_PERCENTS = (25, 50, 75, 90)


def portfolio_slice(
    financials: DataFrame, project_type: str | None = None, status: str | None = None
) -> DataFrame:
    """Filter projects by type, status or both, without recomputing their metrics."""
    for column, value in {"project_type": project_type, "status": status}.items():
        if value is not None:
            financials = financials.filter(col(column) == value)
    return financials


def portfolio_slices(
    financials: DataFrame, types: Sequence[str], statuses: Sequence[str]
) -> DataFrame:
    """Build several slices in one pass, emitting each project once per requested type or status it matches."""
    slice_labels = [
        *(when(col("project_type") == name, f"type={name}") for name in types),
        *(when(col("status") == name, f"status={name}") for name in statuses),
    ]
    return financials.withColumn(
        "slice", explode(array(*slice_labels).cast("array<string>"))
    ).dropna(subset="slice")


def filter_known_status(projects: DataFrame) -> DataFrame:
    """Keep projects with a known status, which excludes all ISS projects."""
    return projects.filter(col("status") != UNKNOWN)


def profit_class() -> Column:
    """Classify a project as ``profitable``, ``loss_making`` or ``break_even`` by the sign of its unrounded profit."""
    profit = col("profit")
    return (
        when(profit > 0, "profitable")
        .when(profit < 0, "loss_making")
        .when(profit == 0, "break_even")
    )


def profit_totals() -> list[Column]:
    """Return aggregates for total revenue, cost and profit, and the weighted margin."""
    return [
        total("contract_price").alias("total_revenue"),
        total("total_cost").alias("total_cost"),
        total("profit").alias("total_profit"),
        safe_percent(total("profit"), total("contract_price")).alias("weighted_margin"),
    ]


def profit_class_counts() -> list[Column]:
    """Return aggregates that count the projects in each profit class."""
    return [
        count_if(profit_class() == name).alias(f"{name}_count")
        for name in ("profitable", "loss_making", "break_even")
    ]


def success_rate() -> Column:
    """Return an aggregate for successes as a percentage of projects with a known status; 0 if there are none."""
    status = col("status")
    return safe_percent(
        count_if(status == "Success"), count_if(status != UNKNOWN)
    ).alias("success_rate")


def failure_rate() -> Column:
    """Return an aggregate for failures as a percentage of GS projects of any status; null if there are none."""
    failed_count = count_if(col("status") == "Fail")
    gs_count = count_if(col("project_type") == "GS")
    return share(failed_count, gs_count).alias("failure_rate")


def top_performer() -> Column:
    """Return an aggregate for the code, name, profit and margin of the most profitable project."""
    return _first_project(-col("profit"), "profit").alias("top_performer")


def biggest_concern() -> Column:
    """Return an aggregate for the least profitable project, with its profit aliased as ``loss`` regardless of sign."""
    return _first_project(col("profit"), "loss").alias("biggest_concern")


def _first_project(sort_key: Column, profit_alias: str) -> Column:
    project = expr(
        f"struct(project_code, project_name, profit AS {profit_alias}, profit_margin AS margin)"
    )
    return min_by(project, struct(sort_key, *REGISTER_ORDER))


def best_type() -> Column:
    """Return an aggregate for the type with the higher total profit (the first on a tie); null unless both occur."""
    type_totals = (
        expr(
            f"struct(-sum(profit) FILTER (WHERE project_type = '{name}') AS shortfall, '{name}' AS name)"
        )
        for name in PROJECT_TYPES
    )
    return when(
        F.min("project_type") < F.max("project_type"), least(*type_totals)["name"]
    ).alias("best_type")


def overall_profitability(financials: DataFrame) -> DataFrame:
    """Return one row with the project count, totals and counts per profit class."""
    return financials.agg(
        F.count("*").alias("project_count"), *profit_totals(), *profit_class_counts()
    )


def metric_statistics(financials: DataFrame, metric: str, by: str) -> DataFrame:
    """Return a metric's mean, sample standard deviation, min, max and count per group, to two decimal places."""
    aggregations = {"mean": avg, "std": stddev_samp, "min": F.min, "max": F.max}
    return financials.groupBy(by).agg(
        *(
            round_half_even(agg_func(metric), 2).alias(name)
            for name, agg_func in aggregations.items()
        ),
        F.count(metric).alias("count"),
    )


def metric_by_type(financials: DataFrame, metric: str) -> DataFrame:
    """Return summary statistics of a metric for each project type."""
    return metric_statistics(financials, metric, "project_type")


def metric_by_status(financials: DataFrame, metric: str) -> DataFrame:
    """Return summary statistics of a metric for each known status."""
    return metric_statistics(filter_known_status(financials), metric, "status")


def efficiency_distribution(financials: DataFrame) -> DataFrame:
    """Return one row with the mean, standard deviation and exact percentiles of profit per hour.

    Empty input yields no rows. Projects without hours are included with a score of 0.
    ``financials`` must be materialized.
    """
    metric = "efficiency_score"
    values = exact_percentiles(
        financials, metric, [percent / 100 for percent in DISTRIBUTION_PERCENTS]
    )
    percentiles = dict(zip(DISTRIBUTION_PERCENTS, values or []))
    return financials.agg(
        avg(metric).alias("mean"),
        lit(percentiles.get(50)).cast("double").alias("median"),
        stddev_samp(metric).alias("std"),
        *(
            lit(percentiles.get(percent)).cast("double").alias(f"p{percent}")
            for percent in DISTRIBUTION_PERCENTS
        ),
    ).filter(col("mean").isNotNull())


def type_comparison(financials: DataFrame) -> DataFrame:
    """Return the count, totals and means per type. ``is_best`` flags the most profitable of two or more types."""
    type_totals = financials.groupBy("project_type").agg(
        F.count("*").alias("project_count"),
        F.sum("contract_price").alias("total_revenue"),
        F.sum("profit").alias("total_profit"),
        avg("profit_margin").alias("mean_margin"),
        avg("efficiency_score").alias("mean_efficiency"),
    )
    profit_window = Window.orderBy(desc("total_profit"), "project_type")
    has_next_type = lead("project_type").over(profit_window).isNotNull()
    return type_totals.withColumn(
        "is_best", (row_number().over(profit_window) == 1) & has_next_type
    )


def best_project_type(financials: DataFrame) -> DataFrame:
    """Return the type with the highest total profit, or no rows if there are fewer than two types."""
    return (
        type_comparison(financials)
        .filter("is_best")
        .select("project_type", "total_profit")
    )


def status_totals(financials: DataFrame) -> DataFrame:
    """Return the count, totals and means of GS projects per status, including the unknown status."""
    return (
        portfolio_slice(financials, project_type="GS")
        .groupBy("status")
        .agg(
            F.count("*").alias("project_count"),
            F.sum("contract_price").alias("total_revenue"),
            F.sum("profit").alias("total_profit"),
            F.sum("total_hours").alias("total_hours"),
            avg("profit").alias("mean_profit"),
            avg("profit_margin").alias("mean_margin"),
        )
    )


def status_breakdown(financials: DataFrame) -> DataFrame:
    """Extend ``status_totals`` with each status's share of GS projects and revenue, and its rank by margin."""
    global_window = Window.partitionBy()
    is_known = col("status") != UNKNOWN
    margin_window = Window.orderBy(
        is_known.desc(), round_for_comparison("mean_margin").desc(), "status"
    )
    return status_totals(financials).withColumns(
        {
            "project_share": share(
                "project_count", F.sum("project_count").over(global_window)
            ),
            "revenue_share": share(
                "total_revenue", F.sum("total_revenue").over(global_window)
            ),
            "margin_rank": when(is_known, row_number().over(margin_window)),
        }
    )


def status_listing(projects: DataFrame, *metrics: str) -> DataFrame:
    """List GS projects with the given metrics and a ``position``, by status in report order, then register order."""
    status_order = array_position(lit(list(STATUSES)), col("status"))
    gs_projects = portfolio_slice(projects, project_type="GS")
    columns = (
        "status",
        "source_file",
        "row_no",
        "project_code",
        "project_name",
        *metrics,
    )
    return number_rows(
        gs_projects.select(*columns), [status_order, "source_file", "row_no"]
    )


def top_projects(financials: DataFrame, metric: str, count: int = 10) -> DataFrame:
    """Return the projects with the highest values of a metric, breaking ties by register order."""
    return top_rows(financials, [desc(metric), *REGISTER_ORDER], count)


def bottom_projects(financials: DataFrame, metric: str, count: int = 10) -> DataFrame:
    """Return the projects with the lowest values of a metric, breaking ties by register order."""
    return top_rows(financials, [asc_nulls_last(metric), *REGISTER_ORDER], count)


def most_profitable(financials: DataFrame, count: int = 20) -> DataFrame:
    """Return the projects with the largest positive profits."""
    return top_projects(financials.filter(col("profit") > 0), "profit", count)


def largest_losses(financials: DataFrame, count: int = 20) -> DataFrame:
    """Return the loss-making projects with the largest losses."""
    return bottom_projects(financials.filter(col("profit") < 0), "profit", count)
