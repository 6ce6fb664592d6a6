"""Standard analyses, each returned as a set of named sections or a single table.

A section has a ``position``, an ``item`` that identifies each row, optional string labels, and
numeric measures. ``unpivot_sections`` combines sections with different schemas into one table. The
financials are scanned once per section, so pass a materialized DataFrame.
"""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    count,
    inline,
    lit,
    stddev_samp,
    struct,
)

from marginbook.functions.arithmetic import safe_percent, total
from marginbook.functions.formatting import format_status_heading, truncate_name
from marginbook.operators import departments, periods, portfolio
from marginbook.operators.joins import as_scalar_subquery
from marginbook.operators.ranking import with_position
from marginbook.plans.summaries import Summaries, take_top_n
from marginbook.settings import Thresholds

Sections = Mapping[str, DataFrame]

EXECUTIVE_SUMMARY = {
    "overview": (
        "total_revenue",
        "total_cost",
        "total_profit",
        "weighted_margin",
        "profitable_count",
        "loss_making_count",
        "break_even_count",
    ),
    "key_findings": (
        "top_performer",
        "biggest_concern",
        "most_productive_department",
        "success_rate",
    ),
    "financial_highlights": (
        "total_work_hours",
        "average_project_size",
        "total_labor_cost",
        "labor_cost_percentage",
    ),
}


def unpivot_sections(sections: Sections) -> DataFrame:
    """Unpivot and union sections into one row per ``section``, ``position`` and ``measure``, keeping the labels."""
    section_dfs = []
    for name, df in sections.items():
        labels = [column for column, dtype in df.dtypes if dtype == "string"]
        measures = [
            column for column in df.columns if column not in ("position", *labels)
        ]
        map_args = ", ".join(
            f"'{measure}', double(`{measure}`)" for measure in measures
        )
        section_dfs.append(
            df.selectExpr(
                f"'{name}' AS section",
                "position",
                f"explode(map({map_args})) AS (measure, value)",
                *labels,
            )
        )
    unioned = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), section_dfs
    )
    return unioned.select(
        *(column for column in unioned.columns if column != "value"), "value"
    )


def _overall_section(df: DataFrame) -> DataFrame:
    return df.selectExpr("1 AS position", "'all' AS item", "*")


def _alphabetical_section(df: DataFrame, item_col: str) -> DataFrame:
    return with_position(df.withColumnRenamed(item_col, "item"), ["item"])


def _project_section(ranked_df: DataFrame, *columns: str) -> DataFrame:
    return ranked_df.selectExpr("position", "project_code AS item", *columns)


def efficiency_analysis(financials: DataFrame, distribution: DataFrame) -> Sections:
    """Profit per hour: best and worst projects, statistics by type and status, and its ``efficiency_distribution``."""
    score_col = "efficiency_score"
    detail_cols = ("project_name AS name", score_col, "profit", "total_hours")
    return {
        "top": _project_section(
            portfolio.top_projects(financials, score_col), *detail_cols
        ),
        "bottom": _project_section(
            portfolio.bottom_projects(financials, score_col), *detail_cols
        ),
        "by_type": _alphabetical_section(
            portfolio.metric_by_type(financials, score_col), "project_type"
        ),
        "by_status": _alphabetical_section(
            portfolio.metric_by_status(financials, score_col), "status"
        ),
        "distribution": _overall_section(distribution),
    }


def profitability_analysis(summaries: Summaries) -> Sections:
    """Analyze profit: totals, the largest profits and losses, profit by type and margin by status."""
    financials = summaries.financials
    detail_cols = ("project_name AS name", "status", "profit", "profit_margin")
    return {
        "overall": _overall_section(summaries.overall().drop("project_count")),
        "profitable": _project_section(
            portfolio.most_profitable(summaries.top_profits()), *detail_cols
        ),
        "loss_making": _project_section(summaries.losses(), *detail_cols),
        "profit_by_type": _alphabetical_section(
            portfolio.metric_by_type(financials, "profit"), "project_type"
        ),
        "margin_by_status": _alphabetical_section(
            portfolio.metric_by_status(financials, "profit_margin"), "status"
        ),
    }


def financial_report(summaries: Summaries, dept_summary: DataFrame) -> Sections:
    """Build the main report from the project financial summaries and the department summary."""
    types = summaries.types().drop("is_best")
    statuses = summaries.statuses().select(
        "status", "project_count", "total_profit", "mean_profit", "mean_margin"
    )
    department_cols = (
        "total_hours",
        "total_labor_cost",
        "num_projects",
        "hours_per_project",
        "hourly_rate",
    )
    return {
        "overview": _overall_section(summaries.overall()),
        "top_profit": _project_section(
            take_top_n(summaries.top_profits()),
            "profit",
            "profit_margin",
            "total_hours",
        ),
        "losses": _project_section(
            take_top_n(summaries.losses()), "profit", "profit_margin"
        ),
        "efficiency": _overall_section(summaries.distribution()),
        "departments": departments.rank_by_labor_cost(dept_summary).selectExpr(
            "position", "department AS item", *department_cols
        ),
        "types": _alphabetical_section(types, "project_type"),
        "statuses": _alphabetical_section(statuses, "status"),
    }


def period_report(
    project_snapshots: DataFrame, department_snapshots: DataFrame
) -> DataFrame:
    """Return totals, types, statuses, top departments and alerts for one period's snapshots, in long format."""
    alerts = periods.alerts(project_snapshots).withColumnsRenamed(
        {"alert": "item", "row_count": "count"}
    )
    sections = {
        "summary": _overall_section(periods.period_summary(project_snapshots)),
        "types": _alphabetical_section(
            periods.period_by_type(project_snapshots), "project_type"
        ),
        "statuses": _alphabetical_section(
            periods.period_by_status(project_snapshots), "status"
        ),
        "departments": periods.top_departments(department_snapshots).withColumnRenamed(
            "department", "item"
        ),
        "alerts": alerts,
    }
    # Only the loss alert has a total, so drop the null totals of the other alerts.
    return unpivot_sections(sections).filter("section <> 'alerts' OR value IS NOT NULL")


def status_report(financials: DataFrame) -> DataFrame:
    """Return every GS project in report order, with the heading and totals for its status."""
    detail_cols = (
        "project_type",
        "contract_price",
        "profit",
        "profit_margin",
        "total_hours",
    )
    listing = portfolio.status_listing(financials, *detail_cols)
    # Safe to broadcast: there are at most five statuses.
    totals = broadcast(portfolio.status_totals(listing))
    joined = listing.drop(*detail_cols).join(totals, "status")
    return joined.select(
        "position",
        "status",
        format_status_heading("status", "project_count").alias("heading"),
        "source_file",
        "row_no",
        "project_code",
        truncate_name("project_name").alias("short_name"),
        "total_revenue",
        "total_profit",
        "mean_margin",
        "total_hours",
    )


def financial_highlights(financials: DataFrame, dept_summary: DataFrame) -> DataFrame:
    """Compute only the executive summary's financial highlights, which do not require project status."""
    project_metrics = financials.agg(
        *_project_size_aggregates(), total("total_cost").alias("total_cost")
    )
    dept_metrics = dept_summary.agg(total("total_labor_cost").alias("total_labor_cost"))
    return _with_labor_share(project_metrics, dept_metrics).select(
        *EXECUTIVE_SUMMARY["financial_highlights"]
    )


def compute_key_metrics(
    financials: DataFrame,
    dept_summary: DataFrame,
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Compute a single row with all metrics used by the executive summary and the recommendation rules.

    Each input is scanned once, so neither needs to be materialized. Labor cost comes from the department
    summary, so unlike ``total_work_hours`` it includes uncoded and unregistered work.
    """
    project_metrics = financials.agg(
        count("*").alias("project_count"),
        *_project_size_aggregates(),
        stddev_samp("efficiency_score").alias("efficiency_deviation"),
        *portfolio.profit_totals(),
        *portfolio.profit_class_counts(),
        portfolio.success_rate(),
        portfolio.failure_rate(),
        portfolio.top_performer(),
        portfolio.biggest_concern(),
        portfolio.best_type(),
    )
    return _with_labor_share(
        project_metrics,
        departments.department_metrics(dept_summary, thresholds.overload_factor),
    )


def _project_size_aggregates() -> list[Column]:
    return [
        total("total_hours").alias("total_work_hours"),
        avg("contract_price").alias("average_project_size"),
    ]


def _with_labor_share(project_df: DataFrame, dept_df: DataFrame) -> DataFrame:
    combined = project_df.withColumn("staff", as_scalar_subquery(dept_df)).select(
        *project_df.columns, "staff.*"
    )
    return combined.withColumn(
        "labor_cost_percentage", safe_percent("total_labor_cost", "total_cost")
    )


def executive_summary(metrics: DataFrame) -> DataFrame:
    """Nest the output of ``compute_key_metrics`` into one struct per executive summary section."""
    return metrics.select(
        *(
            struct(*fields).alias(section)
            for section, fields in EXECUTIVE_SUMMARY.items()
        )
    )


def flatten_executive_summary(summary_df: DataFrame) -> DataFrame:
    """Flatten the executive summary into one top-level column per metric."""
    return summary_df.select(
        "overview", "key_findings.*", "financial_highlights"
    ).selectExpr(
        "overview.*",
        "top_performer.project_code AS top_code",
        "top_performer.project_name AS top_name",
        "top_performer.profit AS top_profit",
        "top_performer.margin AS top_margin",
        "biggest_concern.project_code AS concern_code",
        "biggest_concern.project_name AS concern_name",
        "biggest_concern.loss AS concern_loss",
        "biggest_concern.margin AS concern_margin",
        "most_productive_department",
        "success_rate",
        "financial_highlights.*",
    )


def recommendations(
    metrics: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Return the rules triggered by the output of ``compute_key_metrics``, with their value or subject."""
    labor_share = metrics.labor_cost_percentage
    rules = {
        "project_management": [
            _rule(
                "loss_making",
                metrics.loss_making_count > 0,
                value=metrics.loss_making_count,
            ),
            _rule(
                "efficiency_variance",
                metrics.efficiency_deviation > thresholds.efficiency_deviation,
            ),
            _rule(
                "failure_rate",
                metrics.failure_rate > thresholds.failure_rate,
                value=metrics.failure_rate,
            ),
        ],
        "resources": [
            _rule(
                "costliest_department",
                metrics.costliest_department.isNotNull(),
                subject=metrics.costliest_department,
            ),
            _rule(
                "overloaded",
                metrics.overloaded_count > 0,
                value=metrics.overloaded_count,
            ),
        ],
        "finance": [
            _rule(
                "low_margin",
                metrics.weighted_margin < thresholds.margin,
                value=metrics.weighted_margin,
            ),
            _rule(
                "labor_share", labor_share > thresholds.labor_share, value=labor_share
            ),
        ],
        "strategy": [
            _rule("replicate_top", metrics.project_count > 0),
            _rule(
                "best_type", metrics.best_type.isNotNull(), subject=metrics.best_type
            ),
        ],
    }
    checks = (
        rule.withField("area", lit(area))
        for area, area_rules in rules.items()
        for rule in area_rules
    )
    return (
        metrics.select(inline(array(*checks)))
        .filter("fires")
        .select("rule", "area", "value", "subject")
    )


def _rule(
    name: str,
    condition: Column,
    value: Column | None = None,
    subject: Column | None = None,
) -> Column:
    return struct(
        lit(name).alias("rule"),
        condition.alias("fires"),
        lit(value).cast("double").alias("value"),
        lit(subject).cast("string").alias("subject"),
    )
