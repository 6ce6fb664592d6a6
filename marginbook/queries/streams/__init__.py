"""Entry points that run each streaming job until all available input is processed.

Each returns its persisted result. A rerun with the same ``state_dir`` processes only newly
arrived files. To run a job continuously, use its class in ``marginbook.streaming``.
Upload jobs watch the xlsx files in ``xlsx_dir`` if provided, otherwise the ``workbooks`` table.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from marginbook.plans.books import Books, Source, open_books
from marginbook.sources import files
from marginbook.sources.history import DEPARTMENTS, PROJECTS
from marginbook.sources.scratch import new_scratch_path
from marginbook.sources.versions import short_name
from marginbook.streaming.ingest import EntryIngest, WorkbookIngest
from marginbook.streaming.monitor import StreamingJob
from marginbook.streaming.portfolio import PortfolioRefresh
from marginbook.streaming.projects import BudgetMonitor, CostMonitor
from marginbook.streaming.snapshots import UploadSnapshots
from marginbook.streaming.totals import DepartmentSpend, WeeklyActivity, history_alerts


def _run_available_now(
    job: Callable[[Books, str], StreamingJob],
    spark: SparkSession,
    source: Source,
    state_dir: str | None,
) -> DataFrame:
    return job(
        open_books(spark, source), state_dir or new_scratch_path(spark, "stream")
    ).catch_up()


def stream_timesheet_ingest(
    spark: SparkSession, source: Source, state_dir: str | None = None
) -> DataFrame:
    """Clean incoming entries, compute their cost and store them, deduplicating redelivered rows."""
    return _run_available_now(EntryIngest, spark, source, state_dir)


def stream_workbook_ingest(
    spark: SparkSession,
    source: Source,
    state_dir: str | None = None,
    xlsx_dir: str | None = None,
) -> DataFrame:
    """Ingest incoming uploads, keeping each file's latest accepted version and quarantining invalid ones."""
    return _run_available_now(
        partial(WorkbookIngest, xlsx_dir=xlsx_dir), spark, source, state_dir
    )


def stream_cost_monitor(
    spark: SparkSession, source: Source, state_dir: str | None = None
) -> DataFrame:
    """Update each project's hours, labor cost, profit and margin as entries arrive."""
    return _run_available_now(CostMonitor, spark, source, state_dir)


def stream_budget_overruns(
    spark: SparkSession, source: Source, state_dir: str | None = None
) -> DataFrame:
    """Alert when a project's labor cost exceeds its contract price minus purchase costs."""
    return _run_available_now(BudgetMonitor, spark, source, state_dir)


def stream_weekly_activity(
    spark: SparkSession, source: Source, state_dir: str | None = None
) -> DataFrame:
    """Update hours and active projects per week label, including all late-arriving entries."""
    return _run_available_now(WeeklyActivity, spark, source, state_dir)


def stream_department_spend(
    spark: SparkSession, source: Source, state_dir: str | None = None
) -> DataFrame:
    """Update each department's hours and labor cost over seven-day sliding windows."""
    return _run_available_now(DepartmentSpend, spark, source, state_dir)


def stream_history_alerts(
    spark: SparkSession, source: Source, state_dir: str | None = None
) -> DataFrame:
    """Update monthly loss and low-efficiency alerts as snapshots are appended or replaced."""
    return _run_available_now(history_alerts, spark, source, state_dir)


def stream_portfolio_refresh(
    spark: SparkSession,
    source: Source,
    state_dir: str | None = None,
    xlsx_dir: str | None = None,
) -> DataFrame:
    """Refresh project financials as uploads add or replace files."""
    return _run_available_now(
        partial(PortfolioRefresh, xlsx_dir=xlsx_dir), spark, source, state_dir
    )


def stream_workbook_history_job(
    spark: SparkSession,
    source: Source,
    state_dir: str | None = None,
    xlsx_dir: str | None = None,
    history_dir: str | None = None,
) -> DataFrame:
    """Append each upload's snapshots to history exactly once, refresh the daily report, and return the receipts.

    Unless ``state_dir`` is set, job state is stored under the history directory and shares its lifetime.
    """
    books = open_books(spark, source)
    history = books.working_history(history_dir, (PROJECTS, DEPARTMENTS))
    source_id = short_name(
        files.qualify_path(spark, xlsx_dir or f"{books.folder}/workbooks.parquet")
    )
    books = Books(spark, books.folder, books.settings, history.folder)
    return UploadSnapshots(
        books, state_dir or f"{history.folder}/streams/{source_id}", xlsx_dir
    ).catch_up()
