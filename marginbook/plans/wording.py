"""Render reports as text.

Each renderer converts a report table into rows of ``section``, ``position``, ``step`` and ``line``,
so that reports of any length can be rendered and written on the executors.
"""

from collections.abc import Iterable, Mapping
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    bround,
    col,
    concat_ws,
    lit,
    map_from_arrays,
    posexplode,
    try_element_at,
)

from marginbook.functions.dates import Period
from marginbook.functions.formatting import (
    format_alert_line,
    money,
    number,
    percent,
    text,
)
from marginbook.operators import periods
from marginbook.settings import STATUSES
from marginbook.sources.tables import create_local_dataframe

LINES_SCHEMA = {
    "section": "bigint",
    "position": "bigint",
    "step": "bigint",
    "line": "string",
}
SEPARATOR_WIDTH = 60

FINANCIAL_SECTIONS = {
    "overview": "Overview",
    "top_profit": "Highest profits",
    "losses": "Largest losses",
    "efficiency": "Profit per hour",
    "departments": "Departments by labor cost",
    "types": "Project types",
    "statuses": "GS projects by status",
}
# Label and number format of each measure, in display order.
FINANCIAL_MEASURES = {
    "project_count": ("Projects", "whole"),
    "total_revenue": ("Revenue", "money"),
    "total_cost": ("Cost", "money"),
    "total_profit": ("Profit", "money"),
    "profit": ("Profit", "money"),
    "mean_profit": ("Mean profit", "money"),
    "weighted_margin": ("Weighted margin", "percent"),
    "profit_margin": ("Margin", "percent"),
    "mean_margin": ("Mean margin", "percent"),
    "mean_efficiency": ("Mean profit per hour", "money"),
    "profitable_count": ("With a profit", "whole"),
    "loss_making_count": ("With a loss", "whole"),
    "break_even_count": ("Breaking even", "whole"),
    "total_hours": ("Hours", "whole"),
    "total_labor_cost": ("Labor cost", "money"),
    "num_projects": ("Projects", "whole"),
    "hours_per_project": ("Hours per project", "whole"),
    "hourly_rate": ("Hourly rate", "money"),
    "mean": ("Mean", "money"),
    "median": ("Median", "money"),
    "std": ("Standard deviation", "money"),
    "p25": ("25th percentile", "money"),
    "p50": ("50th percentile", "money"),
    "p75": ("75th percentile", "money"),
    "p90": ("90th percentile", "money"),
}
RANKING_TITLES = {
    "hours": "By hours worked",
    "projects": "By number of projects",
    "hourly_cost": "By labor cost per hour, lowest first",
}
AREA_TITLES = {
    "project_management": "Project management",
    "resources": "Resources",
    "finance": "Finance",
    "strategy": "Strategy",
}


def _map_lookup(key: Column | str, mapping: Mapping[str, Column | str]) -> Column:
    values = array(*map(lit, mapping.values()))
    return try_element_at(map_from_arrays(lit(list(mapping)), values), key)


def _place(column: str, order: Iterable[str]) -> Column:
    return array_position(lit(list(order)), col(column))


def _explode_lines(
    df: DataFrame, section: Column | int, position: Column | int, *lines: Column
) -> DataFrame:
    """Explode each input row into one row per line, dropping null lines."""
    sort_keys = (lit(section).alias("section"), lit(position).alias("position"))
    return df.select(
        *sort_keys, posexplode(array(*lines)).alias("step", "line")
    ).filter(col("line").isNotNull())


def _heading(title: Column | str) -> list[Column]:
    return [lit(""), lit(title), lit("-" * SEPARATOR_WIDTH)]


def _headings(df: DataFrame, column: str, titles: Mapping[str, str]) -> DataFrame:
    return _explode_lines(
        df.select(column).distinct(),
        _place(column, titles),
        0,
        *_heading(_map_lookup(column, titles)),
    )


def _build_document(
    title: str, first_part: DataFrame, *other_parts: DataFrame
) -> DataFrame:
    header = [
        title,
        f"Generated: {datetime.now(timezone.utc):%Y-%m-%d %H:%M:%S} UTC",
        "=" * SEPARATOR_WIDTH,
    ]
    document = create_local_dataframe(
        first_part.sparkSession,
        [(0, 0, *line) for line in enumerate(header)],
        LINES_SCHEMA,
    )
    for part in (first_part, *other_parts):
        document = document.unionByName(part)
    return document


def financial_report(report: DataFrame) -> DataFrame:
    """Render the unpivoted financial report with one line per measure under each item."""
    label = _map_lookup(
        "measure", {name: label for name, (label, _) in FINANCIAL_MEASURES.items()}
    )
    style = _map_lookup(
        "measure", {name: style for name, (_, style) in FINANCIAL_MEASURES.items()}
    )
    formatted_value = _map_lookup(
        style,
        {
            "money": money("value"),
            "percent": percent("value"),
            "whole": number("value"),
        },
    )
    section = _place("section", FINANCIAL_SECTIONS)
    position = col("position")
    items = report.filter(~col("section").isin("overview", "efficiency")).select(
        "section", "position", "item"
    )
    line = text("    ", label, ": ", formatted_value)
    measures = report.select(
        section, position, _place("measure", FINANCIAL_MEASURES), line
    )
    return _build_document(
        "Financial report",
        _headings(report, "section", FINANCIAL_SECTIONS),
        _explode_lines(
            items.distinct(), section, position, text(position, ". ", col("item"))
        ),
        measures.toDF(*LINES_SCHEMA),
    )


def department_report(rankings: DataFrame) -> DataFrame:
    """Render the three department rankings as numbered lists."""
    formatted_value = _map_lookup(
        "ranking",
        {
            "hours": number("value", after=" hours"),
            "projects": number("value", after=" projects"),
            "hourly_cost": text(money("value"), " per hour"),
        },
    )
    line = text(col("position"), ". ", col("department"), ": ", formatted_value)
    ranking_lines = _explode_lines(
        rankings, _place("ranking", RANKING_TITLES), col("position"), line
    )
    return _build_document(
        "Department rankings",
        _headings(rankings, "ranking", RANKING_TITLES),
        ranking_lines,
    )


def format_project_line(name_column: str) -> Column:
    """Format a project as a list item with its code and, if present, its name."""
    return text("  - ", concat_ws(": ", "project_code", name_column))


def status_report(report: DataFrame) -> DataFrame:
    """Render a heading and totals for each status, followed by one line per project."""
    totals = {
        "Revenue": money("total_revenue"),
        "Profit": money("total_profit"),
        "Mean margin": percent("mean_margin"),
        "Hours": number("total_hours"),
    }
    statuses = report.drop(
        "position", "source_file", "row_no", "project_code", "short_name"
    ).distinct()
    section = _place("status", STATUSES)
    header_lines = [
        *_heading(col("heading")),
        *(text(f"{label}: ", value) for label, value in totals.items()),
    ]
    return _build_document(
        "GS projects by status",
        _explode_lines(statuses, section, 0, *header_lines),
        _explode_lines(
            report, section, col("position"), format_project_line("short_name")
        ),
    )


def recommendations(fired: DataFrame) -> DataFrame:
    """Render one recommendation per triggered rule, grouped by area."""
    count = number("value")
    rate = percent("value", 1)
    subject = col("subject")
    messages = {
        "loss_making": text(
            "Look for savings in the ", count, " projects that lose money."
        ),
        "efficiency_variance": "Profit per hour varies widely; agree on common ways to run projects.",
        "failure_rate": text("Find out why ", rate, " of GS projects fail."),
        "costliest_department": text(
            subject, " costs the most in labor; check how its time is used."
        ),
        "overloaded": text(
            "Move projects away from the ",
            count,
            " departments that carry far more than most.",
        ),
        "low_margin": text(
            "The portfolio's margin is only ", rate, "; revisit prices and costs."
        ),
        "labor_share": text(
            "Labor makes up ", rate, " of all cost; look for work to automate."
        ),
        "replicate_top": "Study the projects with the highest profit per hour, and repeat what worked.",
        "best_type": text(
            subject, " projects earn more in total; consider taking on more of them."
        ),
    }
    lines = _explode_lines(
        fired,
        _place("area", AREA_TITLES),
        _place("rule", messages),
        text("  - ", _map_lookup("rule", messages)),
    )
    return _build_document(
        "Recommendations", _headings(fired, "area", AREA_TITLES), lines
    )


def render_daily_report(snapshots: DataFrame, period: Period) -> DataFrame:
    """Render the totals, then the alerts, for a period's snapshots as rows of ``position`` and ``line``."""
    totals = [
        lit(f"Period: {period}"),
        text("Total Projects: ", col("total_projects")),
        text("Total Revenue: ", money("total_revenue")),
        text("Total Profit: ", money("total_profit")),
        text("Avg Profit Margin: ", bround("mean_margin", 2), "%"),
    ]
    messages = {
        "loss_making_projects": text(
            col("row_count"), " projects with total loss of ", money("total_loss")
        ),
        "low_efficiency": text(
            col("row_count"), " projects with low efficiency scores"
        ),
    }
    summary = periods.period_summary(snapshots).select(
        posexplode(array(*totals)).alias("step", "line")
    )
    alerts = periods.alerts(snapshots).select(
        col("position") + len(totals),
        format_alert_line("severity", _map_lookup("alert", messages)),
    )
    return summary.selectExpr("step + 1 AS position", "line").union(alerts)


def daily_report(lines: DataFrame) -> DataFrame:
    """Add the report header to the output of ``render_daily_report``."""
    return _build_document(
        "Daily financial report", _explode_lines(lines, 1, col("position"), col("line"))
    )
