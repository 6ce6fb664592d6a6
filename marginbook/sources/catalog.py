"""Register date-partitioned batch tables as external tables in the Spark catalog.

A table has one partition per report date and batch, added when the batch is committed and
dropped when its date is replaced. Spark prunes partitions in the catalog before listing files,
so a query for one date scans only that date's directories, regardless of history size.
The files remain the source of truth: any session can rebuild its catalog from them without a metastore.
"""

import re
import threading
from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from marginbook.sources import files
from marginbook.sources.schemas import to_ddl
from marginbook.sources.versions import (
    BatchTable,
    Version,
    short_name,
    get_version_start_time,
)

PARTITION_FOLDER = re.compile(
    r"/version=(?P<version>\d+)/(?P<column>[^/=]+)=(?P<day>[^/]+)$"
)
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
MANAGED_PARTITIONS_SETTING = "spark.sql.hive.manageFilesourcePartitions"
# Table properties: a hash of the data directory path, and a checkpoint of the published versions.
FOLDER = "marginbook.folder"
PROGRESS = "marginbook.progress"
_ddl_lock = threading.Lock()


class Partition(NamedTuple):
    """A partition spec identifying one report date within one batch."""

    day: date | None
    version: int

    @classmethod
    def parse(cls, day: str, version: str) -> "Partition":
        return cls(
            None if day == NULL_PARTITION else date.fromisoformat(day), int(version)
        )

    def __str__(self) -> str:
        return f"PARTITION (report_date = {to_sql_literal(self.day) if self.day else 'null'}, version = {self.version})"


def to_sql_literal(value: object) -> str:
    """Format a value as an escaped Spark SQL string literal."""
    return (
        "'"
        + re.sub(r"['\\$]", lambda match: f"\\u{ord(match[0]):04x}", str(value))
        + "'"
    )


def create_namespace(spark: SparkSession, namespace: str, location: str) -> None:
    """Create a namespace if it does not exist. Dropping it deletes ``location``, so do not store data there."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS `{namespace}` LOCATION {to_sql_literal(files.qualify_path(spark, location))}"
    )


class CatalogTable:
    """The catalog entry for a ``BatchTable`` partitioned by ``report_date``."""

    def __init__(self, batch_table: BatchTable, namespace: str, name: str):
        self.stored = batch_table
        self.spark = batch_table.spark
        self.namespace = namespace
        self.name = f"`{namespace}`.{name}"
        self.folder = files.qualify_path(self.spark, batch_table.path)

    def exists(self) -> bool:
        """Return whether a table with this name exists in the catalog."""
        return self.spark.catalog.tableExists(self.name)

    def is_taken(self) -> bool:
        """Return whether the name conflicts with an unrelated table, which must not be modified."""
        return self.exists() and self._properties().get(FOLDER) != short_name(
            self.folder
        )

    def read(self) -> DataFrame:
        """Read the table, including the ``version`` column. Partitions are resolved at execution time."""
        return self.spark.table(self.name)

    def partitions(self) -> list[Partition]:
        """List the partitions currently registered in the catalog."""
        names = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        return [Partition.parse(*re.findall("=([^/]*)", name)) for (name,) in names]

    def publish(
        self, versions: Sequence[Version], min_version_by_date: Mapping[date, int]
    ) -> None:
        """Register committed versions, excluding partitions older than their ``min_version_by_date`` entry.

        Only unpublished versions are listed. The checkpoint is written last, so an interrupted publish is
        redone on the next call. Stale partitions are dropped before new ones are added to avoid double counting.
        """

        def is_live(partition: Partition) -> bool:
            return partition.version >= min_version_by_date.get(partition.day, 0)

        with _ddl_lock:
            if not (new_versions := versions[self._declare(versions) :]):
                return
            if max(min_version_by_date.values(), default=0) >= new_versions[0].number:
                self._alter(
                    "DROP IF EXISTS",
                    ", ",
                    (str(spec) for spec in self.partitions() if not is_live(spec)),
                )
            partition_dirs = (
                entry for version in new_versions for entry in self._folders(version)
            )
            add_clauses = (
                f"{spec} LOCATION {to_sql_literal(path)}"
                for spec, path in partition_dirs
                if is_live(spec)
            )
            self._alter("ADD IF NOT EXISTS", " ", add_clauses)
            self._alter(
                "SET TBLPROPERTIES",
                "",
                [f"('{PROGRESS}' = '{self._progress(versions)}')"],
            )

    def _declare(self, versions: Sequence[Version]) -> int:
        """Return the number of published versions, recreating the table if it is missing or out of sync."""
        if self.exists():
            properties = self._properties()
            if properties.get(FOLDER) != short_name(self.folder):
                raise ValueError(
                    f"{self.name} is a table of other data than {self.folder}"
                )
            num_published = int(properties[PROGRESS].split()[0])
            if properties[PROGRESS] == self._progress(versions[:num_published]):
                return num_published
            # The table is external, so dropping it removes only metadata and leaves the data files intact.
            self.spark.sql(f"DROP TABLE {self.name}")
        if self.spark.conf.get(MANAGED_PARTITIONS_SETTING) != "true":
            raise RuntimeError(
                f"with {MANAGED_PARTITIONS_SETTING} off, Spark would read unfinished batches too"
            )
        create_namespace(self.spark, self.namespace, f"{self.folder}/../_catalog")
        self.spark.sql(
            f"CREATE TABLE {self.name} ({to_ddl(self.stored.schema)}, version int) USING parquet"
            f" PARTITIONED BY (report_date, version) LOCATION {to_sql_literal(self.folder)}"
            f" TBLPROPERTIES ('{FOLDER}' = '{short_name(self.folder)}', '{PROGRESS}' = '{self._progress([])}')"
        )
        return 0

    def _progress(self, versions: Sequence[Version]) -> str:
        suffix = (
            f" {versions[-1].number} {get_version_start_time(self.spark, versions[-1].path)}"
            if versions
            else ""
        )
        return f"{len(versions)}{suffix}"

    def _folders(self, version: Version) -> Iterable[tuple[Partition, str]]:
        for match in filter(
            None, map(PARTITION_FOLDER.search, files.children(self.spark, version.path))
        ):
            if match["column"] != self.stored.partition_by:
                raise ValueError(
                    f"{version.path} is not partitioned by date; import its rows into a new history"
                )
            yield Partition.parse(match["day"], match["version"]), match.string

    def _properties(self) -> dict[str, str]:
        return dict(self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect())

    def _alter(self, operation: str, separator: str, clauses: Iterable[str]) -> None:
        if clauses_sql := separator.join(clauses):
            self.spark.sql(f"ALTER TABLE {self.name} {operation} {clauses_sql}")
