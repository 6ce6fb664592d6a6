"""Write reports to a run's output folder.

Each report is written as a table under ``tables/`` and rendered from that table into ``reports/``,
which keeps the two consistent. Each writer returns the stored table.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp, lit

from marginbook.functions.dates import Period
from marginbook.functions.formatting import json_object
from marginbook.operators import departments, periods
from marginbook.plans import analyses, wording
from marginbook.plans.summaries import Summaries
from marginbook.settings import Thresholds
from marginbook.sources.sinks import write_json, write_table, write_text


def write_financial_report(
    summaries: Summaries, department_summary: DataFrame, folder: str
) -> DataFrame:
    """Write the financial report: overview, top profits, largest losses, efficiency, departments, types, statuses."""
    report = analyses.unpivot_sections(
        analyses.financial_report(summaries, department_summary)
    )
    return _write_short_report(
        report, wording.financial_report, folder, "financial_report"
    )


def write_department_report(summary: DataFrame, folder: str) -> DataFrame:
    """Write the rankings of all departments by hours, project count and labor cost per hour."""
    return _write_short_report(
        departments.rank_departments(summary),
        wording.department_report,
        folder,
        "department_report",
    )


def write_status_report(financials: DataFrame, folder: str) -> DataFrame:
    """Write all GS projects grouped by status. Skip the text report if there are none."""
    report = write_table(
        analyses.status_report(financials), f"{folder}/tables/status_report"
    )
    if not report.isEmpty():
        write_text(wording.status_report(report), f"{folder}/reports/status_report")
    return report


def write_recommendations(
    kpis: DataFrame, folder: str, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Write a recommendation for each management rule triggered by the KPIs."""
    triggered_rules = analyses.recommendations(kpis, thresholds)
    return _write_short_report(
        triggered_rules, wording.recommendations, folder, "recommendations"
    )


def write_executive_summary(kpis: DataFrame, folder: str) -> DataFrame:
    """Write the management KPIs as one nested JSON object with a generation timestamp."""
    summary = write_table(
        analyses.executive_summary(kpis), f"{folder}/tables/executive_summary"
    )
    write_json(
        summary.select(current_timestamp().alias("generated_at"), "*"),
        f"{folder}/reports/executive_summary",
    )
    return summary


def write_period_report(
    project_snapshots: DataFrame, department_snapshots: DataFrame, folder: str
) -> DataFrame:
    """Write a period's totals, types, statuses, top departments and alerts as one JSON object per metric."""
    metrics = analyses.period_report(project_snapshots, department_snapshots)
    report = write_table(metrics, f"{folder}/tables/period_report")
    write_json(
        report.orderBy("section", "position", "measure"),
        f"{folder}/reports/period_report",
    )
    return report


def write_daily_report(snapshots: DataFrame, period: Period, folder: str) -> DataFrame:
    """Write totals and alerts for the project snapshots in a period, typically month to date."""
    return _write_short_report(
        wording.render_daily_report(snapshots, period),
        wording.daily_report,
        folder,
        "daily_report",
    )


def _write_short_report(
    report: DataFrame, render: Callable[[DataFrame], DataFrame], folder: str, name: str
) -> DataFrame:
    """Write a small report (at most a few lines per department) as a table and a single text file."""
    stored_df = write_table(report, f"{folder}/tables/{name}")
    write_text(render(stored_df).coalesce(1), f"{folder}/reports/{name}")
    return stored_df


def daily_log_entry(snapshots: DataFrame, file_path: str) -> DataFrame:
    """Build the report log row for a daily report on the given snapshots."""
    summary = periods.period_summary(snapshots).withColumn(
        "avg_profit_margin", col("mean_margin").cast("double")
    )
    return summary.drop("mean_margin").select(
        lit("daily_summary").alias("report_type"),
        lit(file_path).alias("file_path"),
        json_object("*").alias("summary"),
    )
