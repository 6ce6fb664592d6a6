"""Atomic writes to plain Parquet folders.

Each write goes to a new ``version=N`` subfolder and becomes visible only once it has a commit marker
in ``_finished``. Failed or interrupted writes therefore never affect readers, and a single listing
finds all committed versions. Nothing is renamed or deleted, so this also holds on object stores.
Only one application may write to a folder at a time.
"""

import hashlib
import logging
import re
import threading
import time
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession

from marginbook.sources import files
from marginbook.sources.schemas import Schema, to_ddl
from marginbook.sources.tables import create_local_dataframe

logger = logging.getLogger(__name__)

MARKER_PATH = re.compile(r"(?P<folder>.*)/_finished/(?P<number>\d+)\.(?P<label>.*)")
_version_lock = threading.Lock()


class Version(NamedTuple):
    """A committed write. The label identifies the batch or run that produced it."""

    number: int
    label: str
    path: str


def get_version_start_time(spark: SparkSession, version_path: str) -> int:
    """Return a version's start time in milliseconds, which disambiguates numbers reused in a recreated folder."""
    return files.get_file_signature(spark, f"{version_path}/_application")[1]


def short_name(*parts: object) -> str:
    """Return a short, deterministic hash of the values for use in paths and table names."""
    return hashlib.sha256("\n".join(map(str, parts)).encode()).hexdigest()[:16]


def list_finished_versions(spark: SparkSession, folder: str) -> list[Version]:
    """List the folder's committed versions, oldest first."""
    markers = filter(
        None, map(MARKER_PATH.fullmatch, files.children(spark, f"{folder}/_finished"))
    )
    return sorted(
        Version(
            int(marker["number"]),
            unquote(marker["label"]),
            f"{marker['folder']}/version={marker['number']}",
        )
        for marker in markers
    )


def get_current_version_path(spark: SparkSession, folder: str) -> str:
    """Return the path of the latest committed version in a job's output folder."""
    if versions := list_finished_versions(spark, folder):
        return versions[-1].path
    raise FileNotFoundError(f"no run has finished in {folder}")


@contextmanager
def new_version(spark: SparkSession, folder: str, label: str = "run") -> Iterator[str]:
    """Yield a new version folder to write to, and commit it if the block succeeds."""
    start_time = time.monotonic()
    with _version_lock:
        version_matches = filter(
            None,
            (
                re.search(r"/version=(\d+)$", path)
                for path in files.children(spark, folder)
            ),
        )
        number = (
            f"{max((int(match[1]) for match in version_matches), default=0) + 1:06d}"
        )
        path = f"{folder}/version={number}"
        # Fails if another application claimed the same version number, rather than mixing their files.
        files.create(spark, f"{path}/_application", spark.sparkContext.applicationId)
    yield path
    files.make_marker(spark, f"{folder}/_finished/{number}.{quote(label, safe='')}")
    logger.info(
        "stored %s in %s after %.1f s", label, path, time.monotonic() - start_time
    )


class BatchTable:
    """An append-only table of named batches, each written atomically and idempotently."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        partition_by: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition_by = partition_by

    def versions(self) -> list[Version]:
        """Return the committed versions, oldest first."""
        return list_finished_versions(self.spark, self.path)

    def batches(self) -> set[str]:
        """Return the names of the committed batches."""
        return {version.label for version in self.versions()}

    def append(self, df: DataFrame, batch_name: str) -> None:
        """Append the rows, unless a batch with this name is already committed."""
        if batch_name in self.batches():
            logger.info("%s is already in %s", batch_name, self.path)
            return
        with new_version(self.spark, self.path, batch_name) as path:
            df.select(*self.schema).write.parquet(
                path, mode="append", partitionBy=self.partition_by
            )

    def read(self, versions: Sequence[Version] | None = None) -> DataFrame:
        """Read the given versions, or all committed versions by default, including a ``version`` column."""
        versions = self.versions() if versions is None else versions
        schema = {**self.schema, "version": "int"}
        if not versions:
            return create_local_dataframe(self.spark, [], schema)
        reader = self.spark.read.schema(to_ddl(schema)).option("basePath", self.path)
        return reader.parquet(*(version.path for version in versions)).select(*schema)

    def markers(self) -> DataFrame:
        """Stream the commit markers. The stream has no rows, but new commits trigger a micro-batch."""
        files.make_folder(self.spark, f"{self.path}/_finished")
        return self.spark.readStream.option("maxFileAge", "36500d").text(
            f"{self.path}/_finished/*"
        )

    def read_batch(self, batch_name: str) -> DataFrame:
        """Read the rows appended by one batch."""
        return self.read(
            [version for version in self.versions() if version.label == batch_name]
        ).drop("version")
