"""Streaming ingestion of time entries and workbooks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from marginbook.functions.arithmetic import total
from marginbook.functions.cells import coerce_number
from marginbook.functions.dates import month_start, utc_day
from marginbook.operators.costing import with_labor_cost
from marginbook.operators.joins import unseen
from marginbook.plans.books import Books
from marginbook.sources.buckets import KeyedTable
from marginbook.sources.schemas import SHEET_POSITION
from marginbook.sources.versions import BatchTable
from marginbook.sources.workbooks import (
    ACCEPTED,
    QUARANTINE_SCHEMA,
    RAW_ROWS_SCHEMA,
    Uploads,
    arrival_order,
    sheet_cell,
)
from marginbook.streaming.monitor import StreamingJob, UploadStreamingJob, batch_cache

COSTED_ENTRIES_SCHEMA = {
    **SHEET_POSITION,
    "project_code": "string",
    "week": "string",
    "department": "string",
    "hours": "double",
    "labor_cost": "double",
    "received_at": "timestamp",
}
FILES_SCHEMA = {
    "source_file": "string",
    "uploads": "bigint",
    "rejected": "bigint",
    "newest": "struct<received_at timestamp, upload_id bigint, entries bigint, total_hours double, projects bigint>",
}


class EntryIngest(StreamingJob):
    """Appends streamed entries and their labor cost to a table, deduplicating redelivered rows.

    A row can be redelivered at any time, so deduplicating in Spark's state store would retain every
    key indefinitely. Batches are deduplicated against the target table instead. A redelivered row is
    an exact copy, including ``received_at``, so only keys in the batch's time ranges need to be read.
    """

    name = "entries"

    def __init__(self, books: Books, folder: str):
        super().__init__(books, folder)
        self.entries = BatchTable(
            self.spark,
            f"{folder}/entries",
            {**COSTED_ENTRIES_SCHEMA, "month": "date"},
            "month",
        )

    def changes(self, stream_df: DataFrame) -> DataFrame:
        month = month_start(utc_day("received_at"))
        return with_labor_cost(stream_df, self.books.salaries).select(
            *COSTED_ENTRIES_SCHEMA, month.alias("month")
        )

    def store(self, batch_df: DataFrame, batch: str) -> None:
        with batch_cache() as cache:
            incoming_df = batch_df.distinct()
            if self.entries.batches():
                existing_df = self.entries.read().filter(
                    self._same_times(cache(incoming_df))
                )
                incoming_df = unseen(incoming_df, existing_df, list(SHEET_POSITION))
            self.entries.append(incoming_df, batch)

    def read(self) -> DataFrame:
        return self.entries.read().select(*COSTED_ENTRIES_SCHEMA)

    @staticmethod
    def _same_times(incoming_df: DataFrame) -> Column:
        """Build a predicate on the batch's time range in each month, for partition pruning and file skipping."""
        received_micros = unix_micros("received_at")
        predicate = lit(False)
        for month, *bounds in (
            incoming_df.groupBy("month")
            .agg(F.min(received_micros), F.max(received_micros))
            .collect()
        ):
            min_ts, max_ts = (timestamp_micros(lit(bound)) for bound in bounds)
            predicate |= (col("month") == month) & col("received_at").between(
                min_ts, max_ts
            )
        return predicate


class WorkbookIngest(UploadStreamingJob):
    """Ingests a stream of uploads, tracking each file's latest accepted version and quarantining invalid ones.

    Raw rows are append-only. The files table identifies which rows are current and is updated
    last, so a new version replaces the old one atomically.
    """

    name = "workbooks"

    def __init__(self, books: Books, folder: str, xlsx_dir: str | None = None):
        super().__init__(books, folder, xlsx_dir)
        self.quarantine = BatchTable(
            self.spark, f"{folder}/quarantine", QUARANTINE_SCHEMA
        )
        self.raw_rows = BatchTable(
            self.spark, f"{folder}/raw_rows", RAW_ROWS_SCHEMA, "sheet"
        )
        merge_exprs = [
            *(F.sum(column).alias(column) for column in ("uploads", "rejected")),
            F.max("newest").alias("newest"),
        ]
        self.files = KeyedTable(
            self.spark, f"{folder}/files", FILES_SCHEMA, ["source_file"], merge_exprs
        )

    def store(self, batch_df: DataFrame, batch: str) -> None:
        with batch_cache() as cache:
            uploads = Uploads(cache(batch_df), self.books.settings.sheets, cache)
            self.quarantine.append(uploads.rejected(), batch)
            self.raw_rows.append(uploads.raw_rows(), batch)
            self.files.upsert(self._files(uploads), batch)

    def read(self) -> DataFrame:
        return self.files.read().selectExpr(
            "source_file",
            "uploads",
            "rejected",
            "newest.upload_id AS current_upload_id",
            "newest.entries",
            "newest.total_hours",
            "newest.projects",
        )

    def all_rows(self) -> DataFrame:
        """Return the raw rows of all accepted uploads."""
        return self.raw_rows.read().drop("version")

    def current_rows(self) -> DataFrame:
        """Return the raw rows of each file's current version."""
        current_uploads_df = self.files.read().select("newest.upload_id")
        return (
            self.raw_rows.read()
            .join(current_uploads_df, "upload_id", "left_semi")
            .select(*RAW_ROWS_SCHEMA)
        )

    @staticmethod
    def _files(uploads: Uploads) -> DataFrame:
        """Aggregate only the given uploads into rows for the files table."""
        is_timesheet = col("sheet") == "timesheet"
        rows_df = uploads.raw_rows().withColumn(
            "hours", when(is_timesheet, sheet_cell("timesheet", "hours"))
        )
        upload_stats_df = rows_df.groupBy("upload_id").agg(
            count_if(is_timesheet).alias("entries"),
            total(coerce_number("hours")).alias("total_hours"),
            count_if(
                ~is_timesheet & sheet_cell("gs", "project_code").isNotNull()
            ).alias("projects"),
        )
        is_accepted = col("verdict") == ACCEPTED
        enriched_df = uploads.verdicts.join(
            upload_stats_df, "upload_id", "left"
        ).fillna(0)
        return enriched_df.groupBy("source_file").agg(
            count("*").alias("uploads"),
            count_if(~is_accepted).alias("rejected"),
            F.max(
                when(is_accepted, arrival_order("entries", "total_hours", "projects"))
            ).alias("newest"),
        )
