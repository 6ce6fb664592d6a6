"""The main batch job: from raw tables to imputed financials, analyses, charts, reports and history.

Each run writes a new version of its output folder, which replaces the previous run's outputs only
after all writes complete. Use ``sources.versions.get_current_version_path`` to locate it.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if

from marginbook.functions.dates import Period, today
from marginbook.operators.assumptions import imputation_impact
from marginbook.operators.costing import (
    PROJECT_METRIC_COLUMNS,
    PROJECT_LABEL_COLUMNS,
    compute_project_financials,
)
from marginbook.operators.imputation import IMPUTATION_FLAGS
from marginbook.plans import analyses, reports
from marginbook.plans.books import Books
from marginbook.plans.dashboard import write_dashboard
from marginbook.plans.run_record import RunRecord
from marginbook.plans.summaries import Summaries
from marginbook.session import run_once, run_concurrently
from marginbook.sources import files
from marginbook.sources.history import History, build_replacement_name
from marginbook.sources.scratch import materialize
from marginbook.sources.sinks import write_table
from marginbook.sources.versions import Version, list_finished_versions, new_version
from marginbook.sources.workbooks import Uploads

FINANCIALS = "tables/project_financials"
DEPARTMENTS = "tables/department_summary"


@dataclass(frozen=True)
class Run:
    """A completed run: its output folder, its two main tables, and its history batch name."""

    folder: str
    financials: DataFrame
    departments: DataFrame
    batch: str

    @classmethod
    def of(cls, spark: SparkSession, version: Version) -> "Run":
        """Load a run from a committed version of an output folder."""
        tables = (
            spark.read.parquet(f"{version.path}/{name}")
            for name in (FINANCIALS, DEPARTMENTS)
        )
        return cls(version.path, *tables, version.label)


def imputed_financials(books: Books) -> DataFrame:
    """Compute the financials of every project after imputing missing prices and costs."""
    return compute_project_financials(books.imputed_projects).select(
        *PROJECT_LABEL_COLUMNS, *IMPUTATION_FLAGS, *PROJECT_METRIC_COLUMNS
    )


def run_portfolio_job(
    books: Books,
    output_dir: str,
    history: History | None = None,
    report_date: date | None = None,
    uploads: Uploads | None = None,
    replace: bool = False,
    label: str = "run",
) -> Run:
    """Analyze the books and write all outputs to a version tagged with ``label`` or the history batch name.

    If ``history`` is given, also append the run's snapshots under ``report_date`` (default: today),
    or ``replace`` that date's snapshots, and write the daily month-to-date report. If ``uploads`` is
    given, read the timesheet and registers from each file's latest accepted upload, and quarantine
    rejected uploads. ``run.json`` records loaded, imputed and written counts, and any file with fewer
    rows than in the previous run is reported. To resume an interrupted job, rerun it with the same arguments.
    """
    spark = books.spark
    report_date = report_date or today()
    run_analysis = partial(_analyse, books, output_dir, history, report_date, uploads)
    if not history:
        return run_analysis(label)
    inputs = files.qualify_path(spark, books.folder), uploads and uploads.origin
    with history.run("portfolio", report_date, *inputs) as run_name:
        batch = build_replacement_name(report_date, run_name) if replace else run_name
        # A run may have been interrupted after committing its outputs but before being marked complete in the history.
        committed = [
            version
            for version in list_finished_versions(spark, output_dir)
            if version.label == batch
        ]
        return (
            Run.of(spark, committed[-1])
            if committed and batch in history.departments.batches()
            else run_analysis(batch)
        )


def _analyse(
    books: Books,
    output_dir: str,
    history: History | None,
    report_date: date,
    uploads: Uploads | None,
    batch: str,
) -> Run:
    spark = books.spark
    previous_run = max(list_finished_versions(spark, output_dir), default=None)
    with new_version(spark, output_dir, batch) as folder:
        record = RunRecord(spark, folder)
        if uploads:
            record.store(uploads.rejected(), "quarantine", rejected_uploads=count("*"))
            books = books.with_tables(**uploads.newest_tables())
        load_counts = record.load(books)
        imputed_counts = {
            "imputed_prices": count_if("price_imputed"),
            "imputed_costs": count_if("cost_imputed"),
        }
        financials, dept_summary, _ = run_concurrently(
            spark,
            [
                lambda: record.store(
                    imputed_financials(books), FINANCIALS, **imputed_counts
                ),
                partial(_write_departments, books, record),
                partial(record.audit, load_counts, previous_run and previous_run.path),
            ],
        )
        run = Run(folder, financials, dept_summary, batch)
        output_actions = _build_output_actions(books, run)
        if history:
            output_actions.insert(
                0, partial(_record_history, run, history, report_date, record)
            )
        run_concurrently(spark, output_actions)
        record.close(books, report_date)
    return run


def _write_departments(books: Books, record: RunRecord) -> DataFrame:
    dept_summary = record.store(
        books.department_summary(), DEPARTMENTS, departments=count("*")
    )
    reports.write_department_report(dept_summary, record.folder)
    return dept_summary


def _build_output_actions(books: Books, run: Run) -> list[Callable[[], object]]:
    """Build the actions that write all outputs downstream of a run's two main tables."""
    financials = run.financials
    dept_summary = run.departments
    folder = run.folder
    thresholds = books.settings.thresholds
    summaries = Summaries(financials, shared=True)
    get_key_metrics = run_once(
        lambda: materialize(
            analyses.compute_key_metrics(financials, dept_summary, thresholds)
        )
    )

    def write_output(name: str, df: DataFrame) -> DataFrame:
        return write_table(df, f"{folder}/tables/{name}")

    def build_efficiency_analysis() -> DataFrame:
        return analyses.unpivot_sections(
            analyses.efficiency_analysis(financials, summaries.distribution())
        )

    return [
        lambda: write_dashboard(books, summaries, dept_summary, folder),
        lambda: reports.write_status_report(financials, folder),
        lambda: reports.write_financial_report(summaries, dept_summary, folder),
        lambda: reports.write_executive_summary(get_key_metrics(), folder),
        lambda: write_output(
            "profitability_analysis",
            analyses.unpivot_sections(analyses.profitability_analysis(summaries)),
        ),
        lambda: write_output("imputation_impact", imputation_impact(financials)),
        lambda: write_output("efficiency_analysis", build_efficiency_analysis()),
        lambda: reports.write_recommendations(get_key_metrics(), folder, thresholds),
    ]


def _record_history(
    run: Run, history: History, report_date: date, record: RunRecord
) -> None:
    for table, df in (
        (history.projects, run.financials),
        (history.departments, run.departments),
    ):
        table.append(df, report_date, run.batch)
        # A resumed run skips the write, so there are no rows to observe; get the count from the file footers instead.
        record.counts[f"{table.name}_added"] = table.read_batch(run.batch).count()
    month_to_date = Period.of(end=report_date)
    reports.write_daily_report(
        history.projects.read(month_to_date), month_to_date, run.folder
    )
