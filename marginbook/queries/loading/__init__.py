"""Timesheet and project register ingestion: end-to-end loads and individual steps."""

from pyspark.sql import DataFrame, SparkSession

from marginbook.functions import cells
from marginbook.operators import registers
from marginbook.plans.books import Source, open_books
from marginbook.queries.common import run_folder
from marginbook.sources.schemas import SHEET_POSITION
from marginbook.sources.sinks import write_table


def timesheet_scan(spark: SparkSession, source: Source) -> DataFrame:
    """Parse each timesheet row into an entry with numeric hours, project code, week label and received timestamp."""
    return open_books(spark, source).entries


def timesheet_load(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Write the timesheet entries to the ``entries`` table and return it."""
    with run_folder(spark, output_dir) as run_dir:
        return write_table(
            open_books(spark, source).entries.drop("received_at"), f"{run_dir}/entries"
        )


def extract_project_code(spark: SparkSession, source: Source) -> DataFrame:
    """Return each entry's raw project text and extracted project code."""
    return open_books(spark, source).entries.select(
        *SHEET_POSITION, "project_text", "project_code"
    )


def week_label(spark: SparkSession, source: Source) -> DataFrame:
    """Return each entry's raw date text and parsed week label."""
    return open_books(spark, source).entries.select(
        *SHEET_POSITION, "date_text", "week"
    )


def coerce_number(spark: SparkSession, source: Source) -> DataFrame:
    """Return each entry's raw hours text and coerced numeric value."""
    timesheet = (
        open_books(spark, source)
        .table("timesheet")
        .withColumnRenamed("hours", "hours_text")
    )
    return timesheet.select(
        *SHEET_POSITION, "hours_text", cells.coerce_number("hours_text").alias("hours")
    )


def conform_register(spark: SparkSession, source: Source) -> DataFrame:
    """Return all rows from both registers, tagged with project type and conformed to the four relevant columns."""
    return open_books(spark, source).register_rows


def drop_uncoded_projects(spark: SparkSession, source: Source) -> DataFrame:
    """Return register rows that have a project code, preserving raw cell values."""
    return registers.drop_uncoded(open_books(spark, source).register_rows)


def register_row_number(spark: SparkSession, source: Source) -> DataFrame:
    """Number GS register rows consecutively within each file. The position differs from ``row_no`` after a gap."""
    gs_register = (
        open_books(spark, source).register("GS").select(*SHEET_POSITION, "project_code")
    )
    return registers.number_sheet_rows(gs_register, ["row_no"], "position")


def status_by_position(spark: SparkSession, source: Source) -> DataFrame:
    """Look up color and status by position for each GS register row, including rows without a project code."""
    books = open_books(spark, source)
    gs_register = books.register("GS").select(*SHEET_POSITION, "project_code")
    return registers.with_status(
        gs_register, books.table("row_colors"), books.settings.status_by_color
    )


def gs_register_scan(spark: SparkSession, source: Source) -> DataFrame:
    """Return GS projects with numeric amounts and their row status."""
    return open_books(spark, source).gs_projects


def iss_register_scan(spark: SparkSession, source: Source) -> DataFrame:
    """Return ISS projects with numeric amounts and an unknown status."""
    return open_books(spark, source).iss_projects


def combine_registers(spark: SparkSession, source: Source) -> DataFrame:
    """Union the projects from both registers without deduplicating project codes."""
    return open_books(spark, source).projects()


def register_load(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Write the projects from both registers to the ``projects`` table and return it."""
    with run_folder(spark, output_dir) as run_dir:
        return write_table(open_books(spark, source).projects(), f"{run_dir}/projects")
