"""Base classes for streaming jobs: state directory, checkpoint recovery and exactly-once batch writes."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from marginbook.operators.timesheet import clean_entries
from marginbook.plans.books import Books
from marginbook.sources import files
from marginbook.sources.footers import require_columns
from marginbook.sources.schemas import TABLES
from marginbook.sources.tables import FILES_PER_BATCH, list_batch_files, stream_table
from marginbook.sources.workbooks import as_uploads, watch_workbook_folder


@contextmanager
def batch_cache() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that eagerly caches a DataFrame until the context exits.

    Streams run for months, so intermediate results reused within a batch must leave no files behind.
    """
    with ExitStack() as cleanup:

        def cache(df: DataFrame) -> DataFrame:
            cleanup.callback(df.persist().unpersist)
            df.count()
            return df

        yield cache


class StreamingJob(ABC):
    """A streaming job on the books' ``source`` table, with its checkpoint and tables in one folder.

    No job sets a watermark: entries arrive up to a quarter late and none may be dropped.
    On restart, Spark replays the unfinished batch with the same ID. Writes are idempotent because
    each table commits a given batch name only once.
    """

    name: str
    source = "timesheet"

    def __init__(self, books: Books, folder: str):
        self.books = books
        self.spark = books.spark
        self.folder = folder
        self.checkpoint = f"{folder}/checkpoints/{self.name}"

    def arrivals(self, files_per_batch: int) -> DataFrame:
        """Return the job's input stream."""
        stream_df = stream_table(
            self.spark, self.books.folder, self.source, files_per_batch
        )
        return (
            clean_entries(stream_df, self.books.settings.code_prefixes)
            if self.source == "timesheet"
            else stream_df
        )

    def admit(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Validate a batch's files and return its rows. A file with a missing column fails the batch until replaced."""
        if files.get_file_signature(
            self.spark, f"{self.books.folder}/{self.source}.parquet"
        ):
            self.books.loaded(self.source)
        else:
            require_columns(
                list_batch_files(self.spark, self.checkpoint, batch_id),
                list(TABLES[self.source]),
            )
        return batch_df

    def changes(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformation. Each batch's new and updated rows are passed to ``store``."""
        return stream_df

    @abstractmethod
    def store(self, batch_df: DataFrame, batch: str) -> None:
        """Write one batch to the job's tables. Must be idempotent, as a batch may be replayed."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last committed batch."""

    def start(
        self, files_per_batch: int = FILES_PER_BATCH, **trigger
    ) -> StreamingQuery:
        """Start or resume the job, with a trigger such as ``processingTime="1 minute"``."""
        changes_df = self.changes(self.arrivals(files_per_batch))
        writer = changes_df.writeStream.outputMode("update").foreachBatch(
            self._on_batch
        )
        if trigger:
            writer = writer.trigger(**trigger)
        return writer.option("checkpointLocation", self.checkpoint).start()

    def catch_up(self, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
        """Process everything that has arrived since the last run, stop, and return the result."""
        self.start(files_per_batch, availableNow=True).awaitTermination()
        return self.read()

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.store(self.admit(batch_df, batch_id), f"batch-{batch_id}")


class RunningTotalsJob(StreamingJob):
    """A streaming job whose ``changes`` are running totals that Spark keeps in its state store."""

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Evaluating a batch commits its state, so it must be evaluated exactly once, even on a replay.
        with batch_cache() as cache:
            super()._on_batch(cache(batch_df), batch_id)


class UploadStreamingJob(StreamingJob):
    """A streaming job that reads uploads from xlsx files in ``xlsx_dir`` if set, or from the ``workbooks`` table."""

    source = "workbooks"

    def __init__(self, books: Books, folder: str, xlsx_dir: str | None = None):
        super().__init__(books, folder)
        self.xlsx_dir = xlsx_dir

    def arrivals(self, files_per_batch: int) -> DataFrame:
        if self.xlsx_dir:
            return watch_workbook_folder(self.spark, self.xlsx_dir, files_per_batch)
        return super().arrivals(files_per_batch)

    def admit(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        if self.xlsx_dir:
            return as_uploads(
                batch_df,
                list_batch_files(batch_df.sparkSession, self.checkpoint, batch_id),
                self.xlsx_dir,
            )
        return super().admit(batch_df, batch_id)
