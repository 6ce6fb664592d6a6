"""Batch jobs for uploaded workbooks. Each writes to a run's folder and quarantines rejected uploads there."""

import uuid
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from marginbook.operators import (
    costing,
    departments,
    imputation,
    portfolio,
    registers,
    timesheet,
)
from marginbook.operators.upload_imputation import UPLOAD_KEYS, impute_uploads
from marginbook.plans.books import Books
from marginbook.session import run_concurrently
from marginbook.settings import PROJECT_TYPES, REGISTER_ORDER, Settings
from marginbook.sources.merged import MergedFiles
from marginbook.sources.scratch import materialize
from marginbook.sources.sinks import write_table
from marginbook.sources.workbooks import SHEET_TABLES, Uploads, sheet_table


def upload_entries(raw_rows: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Extract and clean each upload's timesheet entries."""
    return timesheet.clean_entries(
        sheet_table(raw_rows, "timesheet"), settings.code_prefixes
    )


def upload_projects(raw_rows: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Conform, combine and clean each upload's registers for both project types."""
    conformed_dfs = []
    for project_type in PROJECT_TYPES:
        register_df = sheet_table(raw_rows, project_type.lower())
        length = settings.register_lengths.get(project_type)
        conformed_dfs.append(
            registers.conform_register(register_df, project_type, length, UPLOAD_KEYS)
        )
    return registers.clean_register(registers.combine_registers(*conformed_dfs))


class UploadMetrics:
    """Project financials and department summaries per accepted upload. Entries are aggregated once, on construction."""

    def __init__(
        self, uploads: Uploads, salaries: DataFrame, settings: Settings = Settings()
    ):
        self.salaries = salaries
        self.settings = settings
        self.raw_rows = uploads.raw_rows()
        self.bookings = materialize(
            timesheet.bookings(upload_entries(self.raw_rows, settings), UPLOAD_KEYS)
        )

    def financials(self) -> DataFrame:
        """Compute project financials per upload, imputing missing values from that upload only."""
        workload = costing.workload_from_bookings(
            self.bookings, self.salaries, UPLOAD_KEYS
        )
        features = imputation.project_features(
            upload_projects(self.raw_rows, self.settings), workload, UPLOAD_KEYS
        )
        label_columns = (
            *UPLOAD_KEYS,
            *REGISTER_ORDER,
            "project_code",
            "project_name",
            "method",
            "is_complete",
        )
        financials = costing.compute_project_financials(
            impute_uploads(materialize(features), self.settings)
        )
        return financials.select(
            *label_columns,
            *imputation.IMPUTATION_FLAGS,
            *costing.PROJECT_METRIC_COLUMNS,
        )

    def department_summary(self) -> DataFrame:
        """Compute the department summary for each upload."""
        return departments.department_summary(self.bookings, self.salaries, UPLOAD_KEYS)


def quarantine(uploads: Uploads, folder: str) -> DataFrame:
    """Write rejected uploads, with their raw bytes and validation results, to ``quarantine``."""
    return write_table(uploads.rejected(), f"{folder}/quarantine")


def ingest(uploads: Uploads, folder: str) -> DataFrame:
    """Write the rows of all accepted uploads to ``raw_rows``, partitioned by sheet."""
    quarantine(uploads, folder)
    return write_table(uploads.raw_rows(), f"{folder}/raw_rows", partition_by="sheet")


def analyze(
    uploads: Uploads, salaries: DataFrame, folder: str, settings: Settings = Settings()
) -> DataFrame:
    """Analyze each accepted upload independently and return one summary row per upload.

    All uploads are processed in one plan, with the upload included in every key. Their financials and
    department summaries are written under ``tables``.
    """
    metrics = UploadMetrics(uploads, salaries, settings)
    financials, _, _ = run_concurrently(
        salaries.sparkSession,
        [
            lambda: write_table(
                metrics.financials(), f"{folder}/tables/project_financials"
            ),
            lambda: write_table(
                metrics.department_summary(), f"{folder}/tables/department_summary"
            ),
            partial(quarantine, uploads, folder),
        ],
    )
    totals = financials.groupBy(*UPLOAD_KEYS).agg(
        count("*").alias("projects"),
        count_if(~col("is_complete")).alias("incomplete"),
        F.max("method").alias("method"),
        F.sum("total_hours").alias("total_hours"),
        F.sum("labor_cost").alias("labor_cost"),
        *portfolio.profit_totals(),
    )
    accepted_df = uploads.accepted().selectExpr(
        *UPLOAD_KEYS, "source_file", "timesheet_rows AS entries"
    )
    return (
        accepted_df.join(totals, list(UPLOAD_KEYS), "left")
        .fillna(0)
        .fillna("none", ["method"])
    )


def reload(
    uploads: Uploads, books: Books, merged_files: MergedFiles, folder: str
) -> DataFrame:
    """Upsert uploads into a working copy of the source tables, fully replacing the rows of matching files.

    Return the merge action and resulting row count per file and sheet.
    """
    quarantine(uploads, folder)
    source_tables = {
        name: books.loaded(name, keep_others=True) for name in SHEET_TABLES.values()
    }
    merged_files.merge(uploads, source_tables, batch=uuid.uuid4().hex)
    return merged_files.overview()
