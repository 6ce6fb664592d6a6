"""Data quality queries: input issues, their cost impact and suggested corrections."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from marginbook.operators import families, matching, quality, weeks
from marginbook.plans.books import Source, open_books
from marginbook.plans.restatement import restate
from marginbook.queries.common import CLOSING_DATE, PROJECT_ID_COLUMNS, run_folder


def input_quality_report(spark: SparkSession, source: Source) -> DataFrame:
    """Count rows per workbook for each data quality issue that ingestion does not reject."""
    books = open_books(spark, source)
    prefixes = books.settings.code_prefixes
    projects = books.recorded_projects(status=False)
    timesheet_issues = quality.count_entry_issues(
        books.table("timesheet"), projects, books.salaries, prefixes
    )
    return timesheet_issues.unionByName(
        quality.count_register_issues(
            books.register_rows, books.recorded_projects(), prefixes
        )
    )


def hours_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile project and department totals, breaking out uncoded, unregistered and double-counted work."""
    books = open_books(spark, source)
    return quality.reconcile_hours(
        books.bookings, books.salaries, books.projects(status=False)
    )


def duplicate_register_codes(spark: SparkSession, source: Source) -> DataFrame:
    """Return duplicate register codes with their double-counted labor, flagging conflicts."""
    books = open_books(spark, source)
    return quality.find_duplicate_codes(
        books.recorded_projects(status=False), books.workload
    )


def duplicate_entries(spark: SparkSession, source: Source) -> DataFrame:
    """Return entries duplicated by copy-paste or redelivery, with their excess hours."""
    return quality.find_duplicate_entries(open_books(spark, source).table("timesheet"))


def late_entry_report(spark: SparkSession, source: Source) -> DataFrame:
    """Return each department's timesheet submission delay relative to the week worked."""
    return weeks.lateness_by_department(open_books(spark, source).entries)


def project_code_repair(spark: SparkSession, source: Source) -> DataFrame:
    """Suggest a registered code for each timesheet code that is mistyped or concatenated with the project name."""
    books = open_books(spark, source)
    return matching.repair_codes(books.entries, books.projects(status=False))


def uncoded_entry_matching(spark: SparkSession, source: Source) -> DataFrame:
    """Match hours booked without a project code to a registered code by project name."""
    books = open_books(spark, source)
    return matching.match_uncoded(books.entries, books.projects(status=False))


def resolve_project_entities(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve register rows to project entities across duplicate entries, code changes and renames."""
    return families.project_families(open_books(spark, source).projects(status=False))


def department_name_repair(spark: SparkSession, source: Source) -> DataFrame:
    """Match unrecognized names to known departments and report the cost error caused by the fallback rate."""
    books = open_books(spark, source)
    return matching.repair_departments(books.entries, books.salaries)


def idle_projects(
    spark: SparkSession, source: Source, as_of: date = CLOSING_DATE
) -> DataFrame:
    """Return in-progress projects with no timesheet entries in the sixty days up to ``as_of``."""
    books = open_books(spark, source)
    idle = quality.find_idle_projects(books.entries, books.gs_projects, as_of)
    return idle.select(
        *PROJECT_ID_COLUMNS,
        "project_name",
        "contract_price",
        "last_entry_on",
        "idle_days"
    )


def portfolio_restatement_job(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Apply suggested corrections, deduplicate redelivered rows, and return each project's profit before and after."""
    with run_folder(spark, output_dir) as run_dir:
        return restate(open_books(spark, source), run_dir)
