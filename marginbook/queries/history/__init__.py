"""History queries: snapshot writes, period reports and project change tracking.

Read queries use the source's stored history, falling back to the tables in the data directory.
Write queries use a working history in ``history_dir``, initialized as a copy of those tables.
"""

from contextlib import nullcontext
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from marginbook.functions.dates import Period, month_start
from marginbook.functions.formatting import text
from marginbook.operators import periods, timeline
from marginbook.plans import analyses, reports
from marginbook.plans.backfill import backfill_snapshots, month_ends, snapshot_batches
from marginbook.plans.books import Source, open_books
from marginbook.plans.closing import close_date, control_totals
from marginbook.plans.portfolio_job import run_portfolio_job
from marginbook.plans.review import write_review
from marginbook.queries.common import CLOSING_DATE, CLOSING_MONTH, run_folder
from marginbook.session import run_concurrently
from marginbook.sources import files
from marginbook.sources.history import (
    DEPARTMENTS,
    HISTORY_TABLES,
    LOG,
    PROJECTS,
    History,
    build_replacement_name,
)
from marginbook.sources.scratch import materialize, new_scratch_path
from marginbook.sources.versions import BatchTable
from marginbook.streaming.totals import StoredHistoryAlerts

CLOSING_YEAR = Period(date(2023, 10, 1), CLOSING_DATE)
NEXT_CLOSING_DATE = date(2024, 10, 31)
DAILY_SUMMARY_PATH = "reports/daily_summary.txt"


def _read_history_table(
    spark: SparkSession, source: Source, table_name: str, period: Period | None = None
) -> DataFrame:
    return open_books(spark, source).dated(table_name, period)


def _working_history(
    spark: SparkSession,
    source: Source,
    history_dir: str | None,
    *names: str,
    namespace: str | None = None,
) -> History:
    return open_books(spark, source).working_history(history_dir, names, namespace)


def snapshot_tables(
    spark: SparkSession,
    source: Source,
    history_dir: str | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Create and load the three history tables in the Spark catalog, returning their row counts and date ranges.

    If ``namespace`` is "default", ``spark.table("project_snapshots")`` includes existing history and all later runs.
    """
    table_stats = (
        table.read().agg(
            lit(table.name).alias("table_name"),
            count("*").alias("row_count"),
            F.min("report_date").alias("first_date"),
            F.max("report_date").alias("last_date"),
        )
        for table in _working_history(
            spark, source, history_dir, *HISTORY_TABLES, namespace=namespace
        ).tables
    )
    return reduce(DataFrame.union, table_stats)


def project_snapshot_append(
    spark: SparkSession,
    source: Source,
    report_date: date = CLOSING_DATE,
    history_dir: str | None = None,
) -> DataFrame:
    """Append the current project financials to history and return all rows for ``report_date``."""
    snapshots = _working_history(spark, source, history_dir, PROJECTS).projects
    snapshots.append(open_books(spark, source).financials(), report_date)
    return snapshots.read(Period(report_date, report_date)).drop(
        "snapshot_id", "created_at"
    )


def department_snapshot_append(
    spark: SparkSession,
    source: Source,
    report_date: date = CLOSING_DATE,
    history_dir: str | None = None,
) -> DataFrame:
    """Append the current department summary to history and return all rows for ``report_date``."""
    snapshots = _working_history(spark, source, history_dir, DEPARTMENTS).departments
    snapshots.append(open_books(spark, source).department_summary(), report_date)
    return snapshots.read(Period(report_date, report_date)).drop(
        "snapshot_id", "created_at"
    )


def snapshot_rerun_replace(
    spark: SparkSession,
    source: Source,
    report_date: date = CLOSING_DATE,
    history_dir: str | None = None,
) -> DataFrame:
    """Overwrite the project snapshots for ``report_date`` with current financials and return totals for every date."""
    snapshots = _working_history(spark, source, history_dir, PROJECTS).projects
    snapshots.replace(open_books(spark, source).financials(), report_date)
    return periods.totals_by_date(snapshots.read())


def snapshot_backfill(
    spark: SparkSession,
    source: Source,
    period: Period = CLOSING_YEAR,
    history_dir: str | None = None,
) -> DataFrame:
    """Backfill month-end project snapshots for a period and return totals by date and project type."""
    snapshots = _working_history(spark, source, history_dir).projects
    backfill_snapshots(open_books(spark, source), snapshots, month_ends(period))
    return periods.progress_by_date(snapshots.read(period))


def report_log_append(
    spark: SparkSession,
    source: Source,
    report_date: date = CLOSING_DATE,
    file_path: str = DAILY_SUMMARY_PATH,
    history_dir: str | None = None,
) -> DataFrame:
    """Log a daily report with its month-to-date summary and return the log with the new row flagged."""
    report_log = _working_history(spark, source, history_dir, LOG).log
    month_to_date = snapshot_period_scan(spark, source, Period.of(end=report_date))
    batch = report_log.append(
        reports.daily_log_entry(month_to_date, file_path), report_date
    )
    is_new = col("log_id") == report_log.read_batch(batch).select("log_id").scalar()
    return report_log.read().withColumn("appended", is_new).drop("log_id", "created_at")


def portfolio_history_job(
    spark: SparkSession,
    source: Source,
    report_date: date = CLOSING_DATE,
    output_dir: str | None = None,
    history_dir: str | None = None,
) -> DataFrame:
    """Run the portfolio job with history enabled and return appended row counts and month-to-date totals."""
    history = _working_history(spark, source, history_dir, PROJECTS, DEPARTMENTS)
    output_dir = output_dir or new_scratch_path(spark, "output")
    job_result = run_portfolio_job(
        open_books(spark, source), output_dir, history, report_date
    )
    return periods.period_summary(
        history.projects.read(Period.of(end=report_date))
    ).select(
        history.projects.read_batch(job_result.batch)
        .agg(count("*"))
        .scalar()
        .alias("project_rows_added"),
        history.departments.read_batch(job_result.batch)
        .agg(count("*"))
        .scalar()
        .alias("department_rows_added"),
        "total_projects",
        "total_hours",
        "total_revenue",
        "total_cost",
        "total_profit",
        col("mean_margin").cast("double"),
    )


def history_review_job(
    spark: SparkSession,
    source: Source,
    new_date: date = NEXT_CLOSING_DATE,
    restated_date: date = CLOSING_DATE,
    output_dir: str | None = None,
    history_dir: str | None = None,
) -> DataFrame:
    """Append snapshots for a new date, restate an earlier date, and write a monthly review of the history.

    Stored alerts are refreshed before, between and after the two writes. Timelines are also written.
    """
    books = open_books(spark, source)
    history = _working_history(spark, source, history_dir, PROJECTS)
    monitor = StoredHistoryAlerts(
        open_books(spark, history.folder), f"{history.folder}/alerts"
    )
    run = history.run(
        "review", new_date, restated_date, files.qualify_path(spark, books.folder)
    )
    with run as run_name, run_folder(spark, output_dir) as run_dir:
        alerts = monitor.catch_up()
        for batch in snapshot_batches(
            books,
            {
                new_date: run_name,
                restated_date: build_replacement_name(restated_date, run_name),
            },
        ):
            history.projects.append_all([batch])
            alerts = monitor.catch_up()
        return write_review(
            history.projects.read(), alerts, restated_date, new_date, run_dir
        )


def history_sql_job(
    spark: SparkSession,
    source: Source,
    new_date: date = NEXT_CLOSING_DATE,
    restated_date: date = CLOSING_DATE,
    output_dir: str | None = None,
    history_dir: str | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Apply a new close and a restatement to the SQL history tables and return control totals for each phase.

    Phase 1 is the initial load, phase 2 appends ``new_date``, and phase 3 overwrites ``restated_date``.
    Control totals are persisted with the history, so a resumed job retains those from earlier
    phases. The period report spanning the months of both dates is written from the final tables.
    """
    history = _working_history(
        spark, source, history_dir, *HISTORY_TABLES, namespace=namespace
    )
    books = open_books(spark, source).store_bookings()
    snapshot_inputs = materialize(books.financials()), books.department_summary()
    run_close = partial(
        close_date, history, *snapshot_inputs, report_path=DAILY_SUMMARY_PATH
    )
    run = history.run(
        "closing", new_date, restated_date, files.qualify_path(spark, books.folder)
    )
    with run as run_name, run_folder(spark, output_dir) as run_dir:
        totals = control_totals(history)
        phase_totals = BatchTable(
            spark,
            f"{history.folder}/control_totals/{run_name}",
            {"phase": "int", **dict(totals.dtypes)},
        )

        def record_control_totals(phase: int) -> None:
            phase_totals.append(
                totals.withColumn("phase", lit(phase)), f"phase-{phase}"
            )

        record_control_totals(1)
        run_close(new_date, f"{run_name}-new")
        record_control_totals(2)
        run_close(restated_date, f"{run_name}-corrected", replace=True)
        record_control_totals(3)
        period = Period(
            min(new_date, restated_date).replace(day=1), max(new_date, restated_date)
        )
        reports.write_period_report(
            history.projects.read(period), history.departments.read(period), run_dir
        )
    return phase_totals.read().drop("version")


def snapshot_period_scan(
    spark: SparkSession, source: Source, period: Period = CLOSING_MONTH
) -> DataFrame:
    """Read the project snapshots for a period."""
    return _read_history_table(spark, source, PROJECTS, period)


def period_bounds(spark: SparkSession, source: Source) -> DataFrame:
    """Return each distinct report date in history with its month-to-date period."""
    report_dates = (
        _read_history_table(spark, source, PROJECTS).select("report_date").distinct()
    )
    start = month_start("report_date")
    return report_dates.withColumns(
        {"period_start": start, "period": text(start, " to ", col("report_date"))}
    )


def period_summary(
    spark: SparkSession, source: Source, period: Period = CLOSING_MONTH
) -> DataFrame:
    """Return the distinct project count, totals and mean margin for a period's snapshots."""
    summary = periods.period_summary(snapshot_period_scan(spark, source, period))
    return summary.withColumn("mean_margin", col("mean_margin").cast("double"))


def period_by_type(
    spark: SparkSession, source: Source, period: Period = CLOSING_MONTH
) -> DataFrame:
    """Aggregate a period's snapshots by project type."""
    return periods.period_by_type(snapshot_period_scan(spark, source, period))


def period_by_status(
    spark: SparkSession, source: Source, period: Period = CLOSING_MONTH
) -> DataFrame:
    """Aggregate a period's GS snapshots by status, excluding unknown statuses."""
    return periods.period_by_status(snapshot_period_scan(spark, source, period))


def period_top_departments(
    spark: SparkSession, source: Source, period: Period = CLOSING_MONTH
) -> DataFrame:
    """Return the top ten departments by hours in a period's snapshots."""
    return periods.top_departments(
        _read_history_table(spark, source, DEPARTMENTS, period)
    )


def loss_alert(
    spark: SparkSession, source: Source, period: Period = CLOSING_MONTH
) -> DataFrame:
    """Return an alert if any snapshot in the period shows a loss."""
    alerts = periods.alerts(snapshot_period_scan(spark, source, period))
    return alerts.filter(alerts.alert == "loss_making_projects").drop("position")


def low_efficiency_alert(
    spark: SparkSession, source: Source, period: Period = CLOSING_MONTH
) -> DataFrame:
    """Return an alert if any snapshot in the period shows low profit per hour."""
    alerts = periods.alerts(snapshot_period_scan(spark, source, period))
    return alerts.filter(alerts.alert == "low_efficiency").drop(
        "position", "total_loss"
    )


def period_report(
    spark: SparkSession,
    source: Source,
    start: date | None = None,
    end: date | None = CLOSING_DATE,
) -> DataFrame:
    """Return totals, type and status breakdowns, top departments and alerts for a date range.

    If ``start`` is None, the report is month-to-date as of ``end``. If ``end`` is None, today is used.
    """
    snapshots = (
        _read_history_table(spark, source, table_name, Period.of(start, end))
        for table_name in (PROJECTS, DEPARTMENTS)
    )
    return analyses.period_report(*snapshots)


def daily_report(
    spark: SparkSession,
    source: Source,
    as_of: date | None = CLOSING_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the month-to-date text report and return its lines. If ``as_of`` is None, today is used."""
    period = Period.of(end=as_of)
    with run_folder(spark, output_dir) as run_dir:
        return reports.write_daily_report(
            snapshot_period_scan(spark, source, period), period, run_dir
        )


def snapshot_as_of(
    spark: SparkSession, source: Source, as_of: date = CLOSING_DATE
) -> DataFrame:
    """Return the latest snapshot on or before ``as_of`` for each project code."""
    return timeline.as_of(_read_history_table(spark, source, PROJECTS), as_of)


def snapshot_changes(
    spark: SparkSession,
    source: Source,
    old_date: date = date(2024, 8, 31),
    new_date: date = CLOSING_DATE,
) -> DataFrame:
    """Return projects that were added, changed or no longer reported between two dates."""
    return timeline.changes(
        _read_history_table(spark, source, PROJECTS), old_date, new_date
    )


def snapshot_trends(spark: SparkSession, source: Source) -> DataFrame:
    """Return revenue, profit and margin by month and project type, counting each project once per month."""
    return timeline.monthly_trends(_read_history_table(spark, source, PROJECTS))


def status_history(spark: SparkSession, source: Source) -> DataFrame:
    """Return the date intervals during which each GS project held each status."""
    return timeline.status_spells(_read_history_table(spark, source, PROJECTS))


def status_transitions(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize GS project status transitions by count, share and time in the previous status."""
    return timeline.status_transitions(status_history(spark, source))


def persistent_losses(
    spark: SparkSession, source: Source, min_reports: int = 3
) -> DataFrame:
    """Return projects with a loss in at least ``min_reports`` consecutive reports."""
    return timeline.loss_streaks(
        _read_history_table(spark, source, PROJECTS), min_reports
    )


def department_month_ranks(spark: SparkSession, source: Source) -> DataFrame:
    """Rank departments by hours within each month, including the previous month's rank."""
    return periods.department_month_ranks(
        _read_history_table(spark, source, DEPARTMENTS)
    )


def report_log_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate the report log by type and month, including profits from the logged summaries."""
    return periods.audit_report_log(_read_history_table(spark, source, LOG))
