"""Close a report date in all three history tables and verify the result with SQL control totals."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from marginbook.functions.dates import Period
from marginbook.plans import reports
from marginbook.session import run_concurrently
from marginbook.sources.history import History, build_replacement_name

CONTROL_TOTALS_SQL = """
SELECT table_name, report_date, count(*) AS row_count, count(DISTINCT subject) AS subjects,
       CAST(sum(hours) AS decimal(25,2)) AS total_hours, CAST(sum(cost) AS decimal(25,2)) AS labor_cost
FROM (
    SELECT 'project_snapshots', report_date, project_code, coalesce(total_hours, 0), coalesce(labor_cost, 0)
    FROM project_snapshots
    UNION ALL
    SELECT 'department_snapshots', report_date, department, coalesce(total_hours, 0), coalesce(total_labor_cost, 0)
    FROM department_snapshots
    UNION ALL
    SELECT 'report_log', report_date, report_type, NULL, NULL FROM report_log
) AS history(table_name, report_date, subject, hours, cost)
GROUP BY table_name, report_date
"""


def close_date(
    history: History,
    financials: DataFrame,
    departments: DataFrame,
    report_date: date,
    batch: str,
    report_path: str,
    replace: bool = False,
) -> None:
    """Append or ``replace`` the date's project and department snapshots, then log the month-to-date report.

    The log is append-only. Idempotent: a rerun with the same ``batch`` writes only what is missing.
    """
    batch_name = build_replacement_name(report_date, batch) if replace else batch
    snapshots = (history.projects, financials), (history.departments, departments)
    run_concurrently(
        history.spark,
        [partial(table.append, df, report_date, batch_name) for table, df in snapshots],
    )
    month_to_date = history.projects.read(Period.of(end=report_date))
    history.log.append(
        reports.daily_log_entry(month_to_date, report_path), report_date, batch
    )


def control_totals(history: History) -> DataFrame:
    """Query the history tables by name for row count, distinct subjects, hours and labor cost per table and date."""
    return history.sql(CONTROL_TOTALS_SQL)
