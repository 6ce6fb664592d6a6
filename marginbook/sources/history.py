"""Project, department and report history, stored as date-partitioned tables in the Spark catalog.

Snapshots are append-only: there is no business key, so rerunning a date appends its rows again.
Callers that may be retried should pass a batch name, which makes the write idempotent.
"""

import logging
import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    current_timestamp,
    lit,
    map_from_arrays,
)

from marginbook.functions.arithmetic import fits, to_fixed_point
from marginbook.functions.dates import Period
from marginbook.operators.joins import repartition_by_range
from marginbook.operators.ranking import with_serial
from marginbook.session import run_concurrently
from marginbook.settings import REGISTER_ORDER
from marginbook.sources import files
from marginbook.sources.catalog import CatalogTable
from marginbook.sources.schemas import TABLES
from marginbook.sources.versions import BatchTable, Version, short_name

logger = logging.getLogger(__name__)

HISTORY_TABLES = PROJECTS, DEPARTMENTS, LOG = (
    "project_snapshots",
    "department_snapshots",
    "report_log",
)
IMPORT_BATCH = "import"
REPLACEMENT_PREFIX = "replace_"
MAX_CONCURRENT_BATCHES = 12


def build_replacement_name(report_date: date, batch_name: str) -> str:
    """Build a batch name that marks the batch as superseding all earlier rows for its date."""
    return f"{REPLACEMENT_PREFIX}{report_date}_{batch_name}"


def get_replaced_dates(versions: Sequence[Version]) -> dict[date, int]:
    """Map each replaced date to the number of the latest version that replaced it."""
    replacements = (
        version for version in versions if version.label.startswith(REPLACEMENT_PREFIX)
    )
    return {
        date.fromisoformat(version.label.split("_")[1]): version.number
        for version in replacements
    }


def read_current_rows(table: BatchTable) -> DataFrame:
    """Read a table, excluding rows whose ``report_date`` was replaced by a later batch."""
    versions = table.versions()
    df = table.read(versions)
    if not (replaced_dates := get_replaced_dates(versions)):
        return df
    min_version_by_date = map_from_arrays(
        lit(list(replaced_dates)), lit(list(replaced_dates.values()))
    )
    return df.filter(
        col("version") >= coalesce(min_version_by_date[col("report_date")], lit(0))
    )


class Batch(NamedTuple):
    """Rows to append, ordered by their unique ``serial``. If ``report_date`` is None, rows keep their own dates."""

    name: str
    report_date: date | None
    rows: DataFrame


class DatedTable:
    """A history table partitioned by ``report_date``.

    The first column is an id that increases across appends and follows ``order_by`` within each one.
    Rows that come from a single uploaded workbook are stored with its ``upload_id`` for lineage.
    """

    def __init__(
        self, spark: SparkSession, folder: str, name: str, order_by: Sequence[str]
    ):
        self.spark = spark
        self.folder = folder
        self.name = name
        self.order = order_by
        self.schema = TABLES[name]
        self.id_column = next(iter(self.schema))
        self.measures = {
            column: dtype
            for column, dtype in self.schema.items()
            if dtype.startswith("decimal")
        }
        self.stored = BatchTable(
            spark,
            f"{folder}/{name}",
            {**self.schema, "upload_id": "bigint"},
            "report_date",
        )

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        files.make_folder(self.spark, self.stored.path)

    def batches(self) -> set[str]:
        """Return the names of the committed batches."""
        return self.stored.batches()

    def read(self, period: Period | None = None, traced: bool = False) -> DataFrame:
        """Read the table, pruning partitions to ``period`` if given. Include ``upload_id`` if ``traced``."""
        df = (
            self._published()
            .read()
            .select(*self.stored.schema if traced else self.schema)
        )
        return df.filter(period.holds()) if period else df

    def read_batch(self, batch_name: str, traced: bool = False) -> DataFrame:
        """Read the rows appended by one batch."""
        return self.stored.read_batch(batch_name).select(
            *self.stored.schema if traced else self.schema
        )

    def sql_name(self) -> str:
        """Return the table's name in the session catalog."""
        return self._published().name

    def dates(self) -> set[date]:
        """Return the report dates that have rows, using only catalog metadata."""
        return {partition.day for partition in self._published().partitions()} - {None}

    def fits(self) -> Column:
        """Return a predicate that is true when none of a row's measures overflows its decimal type."""
        return array_min(
            array(lit(True), *(fits(*measure) for measure in self.measures.items()))
        )

    def import_rows(self, df: DataFrame) -> None:
        """Seed the table with unmodified rows from a legacy system. The import is applied at most once."""
        if (
            committed_batches := self.batches()
        ) and IMPORT_BATCH not in committed_batches:
            raise ValueError(
                f"{self.name} already has rows, whose ids could clash with the imported ones"
            )
        import_df = df.selectExpr(*self.schema, "bigint(NULL) AS upload_id")
        self.stored.append(
            repartition_by_range(import_df, "report_date", self.id_column), IMPORT_BATCH
        )
        self.publish()

    def append(
        self, df: DataFrame, report_date: date, batch_name: str | None = None
    ) -> str:
        """Atomically append rows for a report date and return the batch name.

        Measures are rounded to two decimal places. A value that overflows its column fails the batch.
        """
        batch_name = batch_name or uuid.uuid4().hex
        self.append_all([Batch(batch_name, report_date, with_serial(df, self.order))])
        return batch_name

    def append_all(self, batches: Sequence[Batch]) -> None:
        """Append several batches concurrently. Each is committed as soon as its write completes."""
        for start in range(0, len(batches), MAX_CONCURRENT_BATCHES):
            try:
                self._append_together(batches[start : start + MAX_CONCURRENT_BATCHES])
            finally:
                self.publish()

    def replace(self, df: DataFrame, report_date: date) -> str:
        """Like ``append``, but atomically supersede the existing rows for the date."""
        return self.append(
            df, report_date, build_replacement_name(report_date, uuid.uuid4().hex)
        )

    def publish(self) -> list[CatalogTable]:
        """Sync and return the catalog tables: one per registered namespace, plus any created by a read."""
        namespace_paths = sorted(
            files.children(self.spark, f"{self.folder}/_namespaces")
        )
        catalog_tables = [
            CatalogTable(self.stored, path.rpartition("/")[2], self.name)
            for path in namespace_paths
        ]
        if (fallback_table := self._unnamed_entry()).exists():
            catalog_tables.append(fallback_table)
        published = []
        for table in catalog_tables:
            if table.is_taken():
                logger.warning(
                    "%s holds other data in this catalog, and does not show %s",
                    table.name,
                    self.folder,
                )
            else:
                published.append(self._publish_as(table))
        return published

    def _published(self) -> CatalogTable:
        """Return an up-to-date catalog table to read from."""
        published = self.publish()
        return published[0] if published else self._publish_as(self._unnamed_entry())

    def _unnamed_entry(self) -> CatalogTable:
        """Return the fallback catalog table, whose namespace is derived from the folder path."""
        return CatalogTable(
            self.stored,
            f"history_{short_name(files.qualify_path(self.spark, self.folder))}",
            self.name,
        )

    def _publish_as(self, table: CatalogTable) -> CatalogTable:
        versions = self.stored.versions()
        table.publish(versions, get_replaced_dates(versions))
        return table

    def _last_id(self) -> int:
        """Return the max id. Ids increase across batch groups, so only an empty latest batch forces a full scan."""
        versions = self.stored.versions()
        if not versions:
            return 0
        max_id_expr = coalesce(F.max(self.id_column), lit(0))
        last_id, last_nonempty_version = (
            self.stored.read(versions[-MAX_CONCURRENT_BATCHES:])
            .agg(max_id_expr, F.max("version"))
            .first()
        )
        return (
            last_id
            if last_nonempty_version == versions[-1].number
            else self.stored.read(versions).agg(max_id_expr).first()[0]
        )

    def _append_together(self, batches: Sequence[Batch]) -> None:
        last_id = self._last_id()
        measures = {
            column: to_fixed_point(column, dtype)
            for column, dtype in self.measures.items()
        }

        def write_batch(id_offset: int, batch: Batch) -> None:
            metadata = {
                self.id_column: col("serial") * len(batches) + id_offset,
                "created_at": current_timestamp(),
            }
            if batch.report_date:
                metadata["report_date"] = lit(batch.report_date)
            if "upload_id" not in batch.rows.columns:
                metadata["upload_id"] = lit(None).cast("bigint")
            self.stored.append(batch.rows.withColumns(measures | metadata), batch.name)

        run_concurrently(
            self.spark,
            [partial(write_batch, *args) for args in enumerate(batches, last_id + 1)],
        )


class History:
    """The three history tables in one folder, created if they do not exist.

    With a ``namespace``, they can be queried as ``<namespace>.project_snapshots`` and so on. The namespace
    is persisted in the folder, so later writes update those tables and any session that opens the folder
    registers them too. Treat them as read-only: rows inserted via SQL would not be in a committed batch.
    """

    def __init__(self, spark: SparkSession, folder: str, namespace: str | None = None):
        self.spark = spark
        self.folder = folder
        self.projects = DatedTable(spark, folder, PROJECTS, REGISTER_ORDER)
        self.departments = DatedTable(spark, folder, DEPARTMENTS, ["department"])
        self.log = DatedTable(
            spark, folder, LOG, ["report_type", "file_path", "summary"]
        )
        self.tables = (self.projects, self.departments, self.log)
        if namespace is not None:
            self._claim(namespace.lower())
        for table in self.tables:
            table.create()
            table.publish()

    @staticmethod
    def exists(spark: SparkSession, folder: str) -> bool:
        """Return whether the folder contains a history."""
        return files.exists(spark, f"{folder}/{PROJECTS}")

    @classmethod
    def open(
        cls, spark: SparkSession, folder: str, namespace: str | None = None
    ) -> "History":
        """Open an existing history. Raise if it is missing, so a mistyped path cannot yield an all-zero report."""
        if not cls.exists(spark, folder):
            raise FileNotFoundError(f"there is no history in {folder}")
        return cls(spark, folder, namespace)

    def table(self, name: str) -> DatedTable:
        """Return a history table by name."""
        return self.tables[HISTORY_TABLES.index(name)]

    def sql(self, query: str) -> DataFrame:
        """Run a query that references the history tables by their unqualified names."""
        ctes = ", ".join(
            f"{table.name} AS (TABLE {table.sql_name()})" for table in self.tables
        )
        return self.spark.sql(
            f"WITH {ctes} SELECT * FROM (\n{query.strip().rstrip(';')}\n)"
        )

    @contextmanager
    def run(self, *job_key: object) -> Iterator[str]:
        """Yield a batch name that stays the same until a run with this ``job_key`` succeeds.

        Completed runs are tracked in the history folder, so a resumed run finds its committed batches
        wherever its other outputs go. The next run, or a run on different input, appends new batches.
        """
        job_id = short_name(files.qualify_path(self.spark, self.folder), *job_key)
        run_number = (
            len(files.children(self.spark, f"{self.folder}/_runs/{job_id}")) + 1
        )
        yield f"analysis-{job_id}-{run_number}"
        files.make_marker(self.spark, f"{self.folder}/_runs/{job_id}/{run_number}")

    def _claim(self, namespace: str) -> None:
        if not re.fullmatch("[a-z0-9_]+", namespace):
            raise ValueError(
                f"a namespace consists of letters, digits and underscores, unlike {namespace!r}"
            )
        for table in self.tables:
            if (
                catalog_table := CatalogTable(table.stored, namespace, table.name)
            ).is_taken():
                raise ValueError(
                    f"{catalog_table.name} is a table of other data than {self.folder}"
                )
        files.make_folder(self.spark, f"{self.folder}/_namespaces/{namespace}")
