"""Report queries, the main job that generates all reports, and report formatting queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from marginbook.functions import arithmetic, formatting
from marginbook.operators import portfolio
from marginbook.operators.costing import PROJECT_LABEL_COLUMNS
from marginbook.plans import analyses, reports, wording
from marginbook.plans.books import Books, Inputs, Source, open_books
from marginbook.plans.custom_reports import write_custom_reports
from marginbook.plans.portfolio_job import run_portfolio_job
from marginbook.plans.summaries import Summaries
from marginbook.plans.workbook_jobs import quarantine
from marginbook.queries.common import PROJECT_ID_COLUMNS, run_folder
from marginbook.settings import REGISTER_ORDER, STATUS_BY_COLOR, Settings
from marginbook.sources.scratch import new_scratch_path
from marginbook.sources.sinks import write_json, write_text

REPORTED_FIGURES = (
    "contract_price",
    "total_hours",
    "total_cost",
    "profit",
    "profit_margin",
    "efficiency_score",
)
# Settings for a firm with facility management (FM) codes, fewer annual hours, and extra status colors.
CUSTOM_SETTINGS = Settings(
    code_prefixes=("GS", "ISS", "FM"),
    hours_per_year=2000,
    status_by_color=STATUS_BY_COLOR | {"Orange": "Negotiation", "green": "Success"},
)


def _key_figures(books: Books) -> DataFrame:
    books.share_bookings()
    return analyses.compute_key_metrics(
        books.financials(), books.department_summary(), books.settings.thresholds
    )


def portfolio_analysis_job(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Run the main job, writing all analyses, chart tables and reports. Returns the imputed financials."""
    return run_portfolio_job(
        open_books(spark, source), output_dir or new_scratch_path(spark, "output")
    ).financials


def custom_report_job(
    spark: SparkSession,
    source: Source,
    kind: str | None = None,
    subject: str | None = None,
    from_uploads: bool = False,
    xlsx_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write an imputed report for each project type, status and department, and return their totals.

    A directory source uses ``CUSTOM_SETTINGS``; an ``Inputs`` source uses its own settings. If
    ``from_uploads`` or ``xlsx_dir`` is set, the timesheet and registers come from each file's latest upload.
    """
    books = open_books(
        spark, source if isinstance(source, Inputs) else Inputs(source, CUSTOM_SETTINGS)
    )
    with run_folder(spark, output_dir) as run_dir:
        if from_uploads or xlsx_dir:
            uploads = books.uploads(xlsx_dir)
            quarantine(uploads, run_dir)
            books = books.with_tables(**uploads.newest_tables())
        return write_custom_reports(books, run_dir, kind, subject).drop("report")


def financial_report(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Write the main financial report as text, and return its metrics."""
    books = open_books(spark, source).store_bookings()
    financials = books.stored_financials(
        *PROJECT_ID_COLUMNS, "status", *REPORTED_FIGURES
    )
    with run_folder(spark, output_dir) as run_dir:
        return reports.write_financial_report(
            Summaries(financials), books.department_summary(), run_dir
        )


def executive_summary(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Write the executive summary as nested JSON, and return it as a single flattened row."""
    metrics = _key_figures(open_books(spark, source))
    with run_folder(spark, output_dir) as run_dir:
        return analyses.flatten_executive_summary(
            reports.write_executive_summary(metrics, run_dir)
        )


def recommendations(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Write recommendations for the triggered management rules, and return those rules."""
    books = open_books(spark, source)
    with run_folder(spark, output_dir) as run_dir:
        return reports.write_recommendations(
            _key_figures(books), run_dir, books.settings.thresholds
        )


def department_report(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Write the three department rankings as text, and return them."""
    with run_folder(spark, output_dir) as run_dir:
        return reports.write_department_report(
            open_books(spark, source).department_summary(), run_dir
        )


def status_report(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Write a text report of GS projects grouped by status, and return the listing with totals."""
    with run_folder(spark, output_dir) as run_dir:
        return reports.write_status_report(
            open_books(spark, source).financials(), run_dir
        )


def status_listing(spark: SparkSession, source: Source) -> DataFrame:
    """Return the GS projects, numbered in status report order."""
    return portfolio.status_listing(open_books(spark, source).gs_projects)


def text_export(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Export one line of text per project in register order, then read back and return the lines."""
    projects = open_books(spark, source).projects(status=False)
    lines = projects.select(
        *REGISTER_ORDER, wording.format_project_line("project_name").alias("line")
    )
    with run_folder(spark, output_dir) as run_dir:
        write_text(lines, f"{run_dir}/projects")
    return spark.read.text(f"{run_dir}/projects").toDF("line")


def json_export(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Export projects with nested metrics as JSON, then read back and return the flattened records."""
    financials = open_books(spark, source).financials()
    records = financials.select(
        *PROJECT_LABEL_COLUMNS, struct(*REPORTED_FIGURES).alias("figures")
    )
    with run_folder(spark, output_dir) as run_dir:
        write_json(records, f"{run_dir}/projects")
    return (
        spark.read.schema(records.schema)
        .json(f"{run_dir}/projects")
        .select(*PROJECT_LABEL_COLUMNS, "figures.*")
    )


def summary_json(spark: SparkSession, source: Source) -> DataFrame:
    """Serialize each project's code, name and status as JSON, in the report log's summary format."""
    summary = formatting.json_object("project_code", "project_name", "status")
    return (
        open_books(spark, source)
        .projects()
        .select(*REGISTER_ORDER, summary.alias("summary"))
    )


def truncate_name(spark: SparkSession, source: Source) -> DataFrame:
    """Truncate each project's name for display in listings."""
    projects = open_books(spark, source).projects(status=False)
    return projects.select(
        *PROJECT_ID_COLUMNS,
        formatting.truncate_name("project_name").alias("short_name"),
    )


def format_measures(spark: SparkSession, source: Source) -> DataFrame:
    """Format each stored snapshot's profit, margin and hours for display in reports."""
    snapshots = open_books(spark, source).dated("project_snapshots")
    return snapshots.select(
        "snapshot_id",
        formatting.money("profit").alias("profit"),
        formatting.percent("profit_margin").alias("profit_margin"),
        formatting.number("total_hours").alias("total_hours"),
    )


def format_labels(spark: SparkSession, source: Source) -> DataFrame:
    """Return the status report heading for each status."""
    status_counts = open_books(spark, source).gs_projects.groupBy("status").count()
    return status_counts.select(
        "status", formatting.format_status_heading("status", "count").alias("heading")
    )


def round_half_even(spark: SparkSession, source: Source) -> DataFrame:
    """Round each project's price to whole yuan using half-even rounding, as in chart labels."""
    prices = (
        open_books(spark, source)
        .projects(status=False)
        .select(*PROJECT_ID_COLUMNS, "contract_price")
    )
    return prices.withColumn(
        "whole_price", arithmetic.round_half_even("contract_price", 0)
    )
