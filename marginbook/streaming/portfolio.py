"""Incremental refresh of project financials as uploads add and replace files."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from marginbook.operators import costing, timesheet
from marginbook.operators.joins import lookup_join
from marginbook.operators.registers import AMOUNT_COLUMNS
from marginbook.plans.books import Books
from marginbook.plans.workbook_jobs import upload_entries, upload_projects
from marginbook.session import run_concurrently
from marginbook.settings import REGISTER_ORDER
from marginbook.sources.buckets import BucketedTable, KeyedTable, get_affected_buckets
from marginbook.sources.schemas import SHEET_POSITION
from marginbook.sources.tables import FILES_PER_BATCH
from marginbook.sources.versions import BatchTable
from marginbook.sources.workbooks import QUARANTINE_SCHEMA, Uploads, arrival_order
from marginbook.streaming.monitor import UploadStreamingJob, batch_cache

CODE, FILE = "project_code", "source_file"
INITIAL_LOAD_BATCH = "loaded"
FILES_SCHEMA = {
    FILE: "string",
    "newest": "struct<received_at timestamp, upload_id bigint>",
}
FILE_CODES_SCHEMA = {FILE: "string", CODE: "string"}
BOOKINGS_SCHEMA = {
    **FILE_CODES_SCHEMA,
    "department": "string",
    "entries": "bigint",
    "hours": "double",
    "tasks": "bigint",
}
PROJECTS = {
    "project_type": "string",
    **SHEET_POSITION,
    CODE: "string",
    "upload_id": "bigint",
    **dict.fromkeys(AMOUNT_COLUMNS, "double"),
}
FINANCIALS_SCHEMA = {
    **PROJECTS,
    "total_hours": "double",
    "num_departments": "bigint",
    "num_tasks": "bigint",
    **dict.fromkeys(
        ("labor_cost", "profit", "profit_margin", "efficiency_score"), "double"
    ),
    "is_current": "boolean",
}


class PortfolioRefresh(UploadStreamingJob):
    """Maintains project financials from a stream of uploads that replace whole files.

    The bookings and projects in each file's current version are bucketed by project code. Each batch
    recomputes the codes in the old and new versions of its files, which retracts a replaced version's
    contribution, including to distinct department counts. It reads only the buckets for those files and
    codes and deletes the replaced rows from them, so its cost does not grow with the number of re-uploads.
    """

    name = "portfolio"

    def __init__(self, books: Books, folder: str, xlsx_dir: str | None = None):
        super().__init__(books, folder, xlsx_dir)
        spark, folder = self.spark, f"{folder}/portfolio"
        self.quarantine = BatchTable(spark, f"{folder}/quarantine", QUARANTINE_SCHEMA)
        self.bookings = BucketedTable(
            spark, f"{folder}/bookings", BOOKINGS_SCHEMA, CODE
        )
        self.projects = BucketedTable(spark, f"{folder}/projects", PROJECTS, CODE)
        self.file_codes = BucketedTable(
            spark, f"{folder}/file_codes", FILE_CODES_SCHEMA, FILE
        )
        self.files = BucketedTable(spark, f"{folder}/files", FILES_SCHEMA, FILE)
        self.financials = KeyedTable(
            spark,
            f"{folder}/financials",
            FINANCIALS_SCHEMA,
            [*REGISTER_ORDER, CODE],
            bucket_by=CODE,
        )

    def start(
        self, files_per_batch: int = FILES_PER_BATCH, **trigger
    ) -> StreamingQuery:
        if INITIAL_LOAD_BATCH not in self.financials.changes.batches():
            projects_df = self.books.recorded_projects(status=False).selectExpr(
                "*", "bigint(NULL) AS upload_id"
            )
            initial_loads = (
                self.bookings,
                _aggregate_coded_bookings(self.books.entries),
            ), (self.projects, projects_df)
            run_concurrently(
                self.spark,
                [
                    partial(table.append, df, INITIAL_LOAD_BATCH)
                    for table, df in initial_loads
                ],
            )
            bookings_df = self.bookings.read()
            projects_df = self.projects.read()
            self.file_codes.append(
                _get_distinct_file_codes(bookings_df, projects_df), INITIAL_LOAD_BATCH
            )
            self._measure(
                bookings_df,
                projects_df.withColumn("is_current", lit(True)),
                INITIAL_LOAD_BATCH,
            )
        return super().start(files_per_batch, **trigger)

    def store(self, batch_df: DataFrame, batch: str) -> None:
        """Apply a batch, updating downstream tables before their sources so a replay still has its inputs."""
        settings = self.books.settings
        with batch_cache() as cache:
            uploads = Uploads(cache(batch_df), settings.sheets, cache)
            self.quarantine.append(uploads.rejected(), batch)
            file_buckets = get_affected_buckets(uploads.newest(), FILE)
            candidates_df = uploads.newest().join(
                self.files.read(file_buckets), FILE, "left"
            )
            new_versions_df = cache(
                candidates_df.filter(
                    col("newest").isNull() | (arrival_order() > col("newest"))
                )
            )
            raw_rows_df = uploads.raw_rows().join(
                new_versions_df, "upload_id", "left_semi"
            )
            bookings_df = cache(
                _aggregate_coded_bookings(upload_entries(raw_rows_df, settings))
            )
            projects_df = cache(
                upload_projects(raw_rows_df, settings).select(*PROJECTS)
            )
            outdated_df = self.file_codes.read(file_buckets).join(
                new_versions_df, FILE, "left_semi"
            )
            codes_df = cache(_get_changed_codes(outdated_df, bookings_df, projects_df))
            code_buckets = get_affected_buckets(codes_df, CODE)
            needs_rewrite = not (
                new_versions_df.dropna(subset="newest").isEmpty()
                and codes_df.filter("is_outdated").isEmpty()
            )

            def read_affected_rows(table: BucketedTable) -> DataFrame:
                return lookup_join(
                    table.read(code_buckets).drop("version"),
                    codes_df,
                    [CODE],
                    "left_semi",
                )

            def replace_file_rows(
                existing_df: DataFrame, incoming_df: DataFrame
            ) -> DataFrame:
                return existing_df.join(new_versions_df, FILE, "left_anti").unionByName(
                    incoming_df
                )

            def update_table(
                table: BucketedTable, buckets: list[int], incoming_df: DataFrame
            ) -> None:
                if batch in table.batches():
                    return
                if needs_rewrite:
                    table.rewrite(
                        buckets,
                        replace_file_rows(
                            table.read(buckets).drop("version"), incoming_df
                        ),
                        batch,
                    )
                else:
                    table.append(incoming_df, batch)

            project_changes_df = _with_tombstones(
                projects_df, read_affected_rows(self.projects), new_versions_df
            )
            self._measure(
                replace_file_rows(read_affected_rows(self.bookings), bookings_df),
                project_changes_df,
                batch,
            )
            table_updates = (self.bookings, code_buckets, bookings_df), (
                self.projects,
                code_buckets,
                projects_df,
            )
            run_concurrently(
                self.spark, [partial(update_table, *args) for args in table_updates]
            )
            update_table(
                self.file_codes,
                file_buckets,
                _get_distinct_file_codes(bookings_df, projects_df),
            )
            update_table(
                self.files,
                file_buckets,
                new_versions_df.select(FILE, arrival_order().alias("newest")),
            )

    def read(self) -> DataFrame:
        return self.financials.read().filter("is_current").drop("is_current")

    def _measure(
        self, bookings_df: DataFrame, projects_df: DataFrame, batch: str
    ) -> None:
        """Compute and upsert financials for a set of project codes. Inputs must include their rows from all files."""
        agg_exprs = (
            F.sum(column).alias(column) for column in ("entries", "hours", "tasks")
        )
        workload_df = costing.workload_from_bookings(
            bookings_df.groupBy(CODE, "department").agg(*agg_exprs), self.books.salaries
        )
        self.financials.upsert(
            costing.project_financials(projects_df, workload_df), batch
        )


def _aggregate_coded_bookings(entries_df: DataFrame) -> DataFrame:
    return timesheet.bookings(entries_df, [FILE]).dropna(subset=CODE)


def _get_distinct_file_codes(
    bookings_df: DataFrame, projects_df: DataFrame
) -> DataFrame:
    return (
        bookings_df.select(*FILE_CODES_SCHEMA)
        .union(projects_df.select(*FILE_CODES_SCHEMA))
        .distinct()
    )


def _get_changed_codes(
    outdated_df: DataFrame, bookings_df: DataFrame, projects_df: DataFrame
) -> DataFrame:
    """Return the project codes in old or new file versions, flagging those with stale rows as ``is_outdated``."""
    incoming_df = (
        bookings_df.select(CODE)
        .union(projects_df.select(CODE))
        .withColumn("is_outdated", lit(False))
    )
    codes_df = incoming_df.union(outdated_df.select(CODE, lit(True)))
    return codes_df.groupBy(CODE).agg(F.max("is_outdated").alias("is_outdated"))


def _with_tombstones(
    incoming_df: DataFrame, existing_df: DataFrame, new_versions_df: DataFrame
) -> DataFrame:
    """Return the current projects plus tombstones (``is_current`` false) that soft-delete removed ones.

    An existing project is removed if its file is in ``new_versions_df`` and it is absent from ``incoming_df``.
    """
    unmatched_df = existing_df.join(incoming_df, [*REGISTER_ORDER, CODE], "left_anti")
    flagged_df = unmatched_df.join(
        new_versions_df.select(FILE, lit(False).alias("is_current")), FILE, "left"
    )
    return flagged_df.unionByName(incoming_df, allowMissingColumns=True).fillna(
        True, ["is_current"]
    )
