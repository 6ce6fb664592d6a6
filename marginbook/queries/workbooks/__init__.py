"""Queries that validate, ingest, merge and analyze uploaded workbooks.

Uploads are read from the xlsx files in ``xlsx_dir`` if provided, otherwise from the ``workbooks`` table.
"""

from pyspark.sql import DataFrame, SparkSession

from marginbook.operators import loads, revisions, scorecard
from marginbook.plans import workbook_jobs
from marginbook.plans.books import Source, open_books
from marginbook.plans.portfolio_job import run_portfolio_job
from marginbook.plans.run_record import read_load_counts
from marginbook.queries.common import run_folder
from marginbook.sources.merged import MergedFiles
from marginbook.sources.scratch import new_scratch_path
from marginbook.sources.versions import list_finished_versions
from marginbook.sources.workbooks import SHEET_TABLES
from marginbook.streaming.ingest import WorkbookIngest

BEFORE_UPLOADS = "before-uploads"


def workbook_validation(
    spark: SparkSession,
    source: Source,
    xlsx_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Quarantine invalid uploads, and return the validation result for every upload."""
    uploads = open_books(spark, source).uploads(xlsx_dir)
    with run_folder(spark, output_dir) as run_dir:
        workbook_jobs.quarantine(uploads, run_dir)
    return uploads.verdicts.drop("received_at")


def workbook_ingest(
    spark: SparkSession,
    source: Source,
    xlsx_dir: str | None = None,
    output_dir: str | None = None,
    watch: bool = False,
) -> DataFrame:
    """Store the timesheet and register rows of all accepted uploads, and return them.

    If ``watch`` is set, ingest only the files that arrived since the last call with the same ``output_dir``.
    """
    if watch:
        job = WorkbookIngest(
            open_books(spark, source),
            output_dir or new_scratch_path(spark, "stream"),
            xlsx_dir,
        )
        job.catch_up()
        return job.all_rows()
    with run_folder(spark, output_dir) as run_dir:
        return workbook_jobs.ingest(
            open_books(spark, source).uploads(xlsx_dir), run_dir
        )


def workbook_reload_merge(
    spark: SparkSession,
    source: Source,
    xlsx_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Merge each file's latest accepted upload into the loaded tables, and return the resulting state per file."""
    books = open_books(spark, source)
    output_dir = output_dir or new_scratch_path(spark, "output")
    with run_folder(spark, output_dir) as run_dir:
        return workbook_jobs.reload(
            books.uploads(xlsx_dir), books, MergedFiles(spark, output_dir), run_dir
        )


def workbook_version_changes(
    spark: SparkSession, source: Source, xlsx_dir: str | None = None
) -> DataFrame:
    """Return the entries and register rows added or removed between consecutive versions of each workbook."""
    books = open_books(spark, source)
    uploads = books.uploads(xlsx_dir)
    loaded_tables = {sheet: books.loaded(name) for sheet, name in SHEET_TABLES.items()}
    return revisions.diff_versions(
        uploads.accepted(), uploads.raw_rows(), loaded_tables
    )


def workbook_analysis_job(
    spark: SparkSession,
    source: Source,
    xlsx_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Impute missing values and compute metrics per accepted upload, and return a profit overview for each."""
    books = open_books(spark, source)
    with run_folder(spark, output_dir) as run_dir:
        return workbook_jobs.analyze(
            books.uploads(xlsx_dir), books.salaries, run_dir, books.settings
        )


def portfolio_job(
    spark: SparkSession,
    source: Source,
    xlsx_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the main job directly on workbooks, combining each file's latest upload into one portfolio."""
    books = open_books(spark, source)
    output_dir = output_dir or new_scratch_path(spark, "output")
    return run_portfolio_job(
        books, output_dir, uploads=books.uploads(xlsx_dir)
    ).financials


def portfolio_run_audit(
    spark: SparkSession,
    source: Source,
    xlsx_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the main job before and after merging the uploads, and compare the load counts per file.

    Rows with a null file hold run-level totals. If the second run is interrupted, a retry skips the first.
    """
    books, output_dir = open_books(spark, source), output_dir or new_scratch_path(
        spark, "output"
    )
    if [run.label for run in list_finished_versions(spark, output_dir)][-1:] != [
        BEFORE_UPLOADS
    ]:
        run_portfolio_job(books, output_dir, label=BEFORE_UPLOADS)
    merged = MergedFiles(spark, new_scratch_path(spark, "books"))
    with run_folder(spark, f"{output_dir}/uploads") as run_dir:
        workbook_jobs.reload(books.uploads(xlsx_dir), books, merged, run_dir)
    run_portfolio_job(
        books.with_tables(
            **{name: merged.read(name) for name in SHEET_TABLES.values()}
        ),
        output_dir,
    )
    before, after = list_finished_versions(spark, output_dir)[-2:]
    return loads.compare_loads(
        read_load_counts(spark, before.path), read_load_counts(spark, after.path)
    )


def workbook_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Return a profit overview for each loaded workbook, ranked by profit."""
    books = open_books(spark, source)
    return scorecard.workbook_scorecard(
        books.entries, books.register_rows, books.projects(), books.salaries
    )
