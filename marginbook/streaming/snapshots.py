"""Stream workbook uploads into history snapshots and the daily report."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, zeroifnull

from marginbook.functions.dates import Period, utc_day
from marginbook.operators.joins import lookup_join
from marginbook.operators.ranking import with_serial
from marginbook.operators.registers import with_status, with_unknown_status
from marginbook.operators.upload_imputation import UPLOAD_KEYS
from marginbook.plans import reports
from marginbook.plans.books import Books
from marginbook.plans.workbook_jobs import UploadMetrics
from marginbook.session import run_concurrently
from marginbook.sources import files
from marginbook.sources.history import Batch, DatedTable, History
from marginbook.sources.scratch import materialize, passing_scratch
from marginbook.sources.versions import BatchTable, new_version, short_name
from marginbook.sources.workbooks import ACCEPTED, QUARANTINE_SCHEMA, Uploads
from marginbook.streaming.monitor import UploadStreamingJob

TOO_LARGE = "too_large"
# Maps each total on an upload's receipt to the history column it sums.
PROJECT_TOTALS = {
    "project_hours": "total_hours",
    "labor_cost": "labor_cost",
    "total_revenue": "contract_price",
    "total_profit": "profit",
}
DEPARTMENT_TOTALS = {
    "department_hours": "total_hours",
    "department_labor_cost": "total_labor_cost",
}
METRICS_SCHEMA = {
    **dict.fromkeys(("project_rows", "department_rows"), "bigint"),
    **dict.fromkeys((*PROJECT_TOTALS, *DEPARTMENT_TOTALS), "decimal(25,2)"),
}
RECEIPTS_SCHEMA = {
    "upload_id": "bigint",
    "source_file": "string",
    "report_date": "date",
    "verdict": "string",
    **METRICS_SCHEMA,
}


class UploadSnapshots(UploadStreamingJob):
    """Computes snapshots for each upload independently and appends them to history under its UTC receive date.

    All uploads in a batch share one query plan. An upload with a value that overflows the history schema
    is quarantined like an unreadable one, so it cannot block the others. Every upload gets a receipt:
    an audit record aggregated from the rows actually written.
    """

    name = "snapshots"

    def __init__(self, books: Books, folder: str, xlsx_dir: str | None = None):
        super().__init__(books, folder, xlsx_dir)
        if not books.history_dir:
            raise ValueError("name the history that the snapshots are to be added to")
        self.history = History(self.spark, books.history_dir)
        self.quarantine = BatchTable(
            self.spark, f"{folder}/snapshots/quarantine", QUARANTINE_SCHEMA
        )
        self.receipts = BatchTable(
            self.spark, f"{folder}/snapshots/receipts", RECEIPTS_SCHEMA
        )
        self.daily_reports = f"{folder}/snapshots/daily_report"

    def store(self, batch_df: DataFrame, batch: str) -> None:
        if batch in self.receipts.batches():
            return
        with passing_scratch(self.spark):
            incoming_df = materialize(batch_df)
            uploads = Uploads(incoming_df, self.books.settings.sheets)
            snapshots = self._snapshots(uploads)
            validation_df = materialize(
                _validate_snapshot_sizes(uploads.verdicts, snapshots)
            )
            rejected_df = validation_df.filter(col("verdict") != ACCEPTED).select(
                *UPLOAD_KEYS, "verdict"
            )
            accepted_df = validation_df.filter(col("verdict") == ACCEPTED).select(
                *UPLOAD_KEYS, "report_date", "received_at"
            )
            batch_name = self._history_batch(batch)

            def append_snapshot(table: DatedTable, df: DataFrame) -> None:
                order_by = ("report_date", "received_at", *UPLOAD_KEYS, *table.order)
                table.append_all(
                    [
                        Batch(
                            batch_name,
                            None,
                            with_serial(
                                lookup_join(df, accepted_df, UPLOAD_KEYS, "inner"),
                                order_by,
                            ),
                        )
                    ]
                )

            write_quarantine = partial(
                self.quarantine.append,
                incoming_df.join(rejected_df, list(UPLOAD_KEYS)),
                batch,
            )
            run_concurrently(
                self.spark,
                [
                    write_quarantine,
                    *(partial(append_snapshot, *args) for args in snapshots.items()),
                ],
            )
            self._write_daily_report()
            self.receipts.append(self._receipts(validation_df, batch_name), batch)

    def read(self) -> DataFrame:
        return self.receipts.read().drop("version")

    def _history_batch(self, batch: str) -> str:
        """Namespace the batch name by checkpoint, since streams sharing a history each number their batches from 0."""
        return f"uploads-{short_name(files.read(self.spark, f'{self.checkpoint}/metadata'))}-{batch}"

    def _snapshots(self, uploads: Uploads) -> dict[DatedTable, DataFrame]:
        books = self.books
        metrics = UploadMetrics(uploads, books.salaries, books.settings)
        financials_df = materialize(metrics.financials())
        is_gs = col("project_type") == "GS"
        colors_df = books.table("row_colors").join(
            uploads.accepted(), "source_file", "left_semi"
        )
        gs_projects_df = with_status(
            financials_df.filter(is_gs), colors_df, books.settings.status_by_color
        )
        return {
            self.history.projects: materialize(
                gs_projects_df.union(with_unknown_status(financials_df.filter(~is_gs)))
            ),
            self.history.departments: materialize(metrics.department_summary()),
        }

    def _write_daily_report(self) -> None:
        if dates := self.history.projects.dates() | self.history.departments.dates():
            period = Period.of(end=max(dates))
            with new_version(self.spark, self.daily_reports) as folder:
                reports.write_daily_report(
                    self.history.projects.read(period), period, folder
                )

    def _receipts(self, validation_df: DataFrame, batch_name: str) -> DataFrame:
        for table, count_col, totals in (
            (self.history.projects, "project_rows", PROJECT_TOTALS),
            (self.history.departments, "department_rows", DEPARTMENT_TOTALS),
        ):
            agg_exprs = (F.sum(column).alias(alias) for alias, column in totals.items())
            totals_df = (
                table.read_batch(batch_name, traced=True)
                .groupBy(*UPLOAD_KEYS)
                .agg(count("*").alias(count_col), *agg_exprs)
            )
            validation_df = validation_df.join(totals_df, list(UPLOAD_KEYS), "left")
        return validation_df.withColumns(
            {
                metric: zeroifnull(metric).cast(dtype)
                for metric, dtype in METRICS_SCHEMA.items()
            }
        )


def _validate_snapshot_sizes(
    validation_df: DataFrame, snapshots: dict[DatedTable, DataFrame]
) -> DataFrame:
    """Add each upload's ``report_date`` and reject uploads with a row that overflows the target schema."""
    overflow_dfs = (
        df.filter(~table.fits()).select(*UPLOAD_KEYS) for table, df in snapshots.items()
    )
    oversized_df = (
        reduce(DataFrame.union, overflow_dfs)
        .distinct()
        .withColumn("refusal", lit(TOO_LARGE))
    )
    flagged_df = validation_df.join(oversized_df, list(UPLOAD_KEYS), "left")
    return flagged_df.withColumns(
        {
            "verdict": coalesce("refusal", "verdict"),
            "report_date": utc_day("received_at"),
        }
    )
