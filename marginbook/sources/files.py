"""File utilities for any Hadoop-compatible file system accessible to Spark."""

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, replace, url_decode


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def get_file_signature(spark: SparkSession, path: str) -> tuple[int, int] | None:
    """Return a file's size and modification time, or None if the path is a directory or does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.isFile(hadoop_path):
        return None
    status = fs.getFileStatus(hadoop_path)
    return status.getLen(), status.getModificationTime()


def children(spark: SparkSession, folder: str) -> list[str]:
    """List the paths directly under a directory, or return an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    apache = spark._jvm.org.apache
    paths = apache.hadoop.fs.FileUtil.stat2Paths(fs.listStatus(hadoop_path))
    # Fetch as a single string: one Py4J call per path would slow down a stream with thousands of batches.
    listing = apache.commons.lang3.StringUtils.join(
        apache.commons.collections4.IteratorUtils.getIterator(paths), "\n"
    )
    return listing.splitlines()


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the ``path`` of each input file of ``df``, read from Spark's file index within the JVM."""
    spark = df.sparkSession
    iterator_utils = spark._jvm.org.apache.commons.collections4.IteratorUtils
    uris = iterator_utils.toList(iterator_utils.getIterator(df._jdf.inputFiles()))
    uri_dataset = spark._jsparkSession.createDataset(
        uris, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(uri_dataset.toDF(), spark).select(decoded("value").alias("path"))


def decoded(uri_col: str) -> Column:
    """URL-decode a column of Spark file URIs, preserving literal plus signs."""
    return url_decode(replace(uri_col, lit("+"), lit("%2B")))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def create(spark: SparkSession, path: str, content: str) -> None:
    """Write a small UTF-8 file, failing if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content.encode())


def read(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def make_marker(spark: SparkSession, path: str) -> None:
    """Create a marker file, failing if it already exists. It is empty, so readers never see a partial write."""
    create(spark, path, "")


def make_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named directory that is deleted on application exit, leaving ``parent`` intact."""
    path = f"{parent}/temporary-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def passing_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a uniquely named directory that is deleted on context exit, leaving ``parent`` intact."""
    path = make_temporary_folder(spark, parent)
    try:
        yield path
    finally:
        fs, hadoop_path = _get_fs_and_path(spark, path)
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)
