"""Intermediate tables materialized in the cluster's shared checkpoint directory."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from marginbook.session import is_local_master, with_option
from marginbook.sources import files
from marginbook.sources.sinks import write_table

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Thread-local property, inherited by child threads, that holds the directory of the active ``passing_scratch`` block.
TEMP_SCRATCH_SETTING = "marginbook.scratch"
# On local or mounted disks, Hadoop would otherwise add a checksum file per file and spawn a process to set its permissions.
NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

Store = Callable[[DataFrame], DataFrame]


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory.

    If none is configured, fall back to a temporary directory in local mode and raise otherwise.
    """
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(CHECKPOINT_SETTING, None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if not is_local_master(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="marginbook-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the checkpoint directory that is deleted by the time the application exits."""
    if scratch_dir := spark.sparkContext.getLocalProperty(TEMP_SCRATCH_SETTING):
        return f"{scratch_dir}/{uuid.uuid4().hex}/{purpose}"
    return f"{files.make_temporary_folder(spark, f'{get_checkpoint_dir(spark)}/marginbook')}/{purpose}"


@contextmanager
def passing_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete data materialized within the block on exit, so long-running streams do not accumulate it."""
    sc = spark.sparkContext
    previous_dir = sc.getLocalProperty(TEMP_SCRATCH_SETTING)
    with files.passing_folder(
        spark, f"{get_checkpoint_dir(spark)}/marginbook"
    ) as scratch_dir:
        sc.setLocalProperty(TEMP_SCRATCH_SETTING, scratch_dir)
        try:
            yield
        finally:
            sc.setLocalProperty(TEMP_SCRATCH_SETTING, previous_dir)


def materialize(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Eagerly write the rows to scratch storage and return a DataFrame backed by that copy.

    Use this for results that are read several times. Unlike a cache, the copy survives executor loss,
    allows column pruning for each reader, and gives the optimizer an accurate size. It is deleted when
    the application exits.
    """
    return write_table(
        rows,
        new_scratch_path(rows.sparkSession, "rows"),
        partition_by,
        **NO_CHECKSUM_OPTIONS,
    )


@contextmanager
def interim_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a function like ``materialize`` for a job's intermediate results, which are deleted on exit.

    Anything needed after the block must be written elsewhere before it exits.
    """
    with files.passing_folder(
        spark, f"{get_checkpoint_dir(spark)}/marginbook"
    ) as scratch_dir:
        yield lambda df: write_table(
            df, f"{scratch_dir}/{uuid.uuid4().hex}", **NO_CHECKSUM_OPTIONS
        )


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each action instead of waiting for garbage collection.

    A chain of large steps that each write their result then needs disk space for only one step at a time.
    """
    with with_option(spark, SHUFFLE_CLEANUP_SETTING, "true"):
        yield
