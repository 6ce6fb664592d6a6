"""Validate that every file in a Parquet table has the required columns, reading only the footers.

Spark infers a table's schema from one file and fills columns missing from other files with nulls,
so missing hours or prices would silently count as 0. Validating up front keeps checks out of the
scan itself, which preserves predicate pushdown.
"""

import re
import sys
from collections.abc import Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import cache, partial
from urllib.parse import quote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from marginbook.session import run_concurrently

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Footers are only a few kilobytes, so reads are dominated by storage latency.
MAX_CONCURRENT_FOOTER_READS = 16
DOUBTS_AT_ONCE = 1_000


class MissingColumnsError(ValueError):
    """Raised when a table is missing required columns."""


def require_columns(paths_df: DataFrame, columns: Sequence[str]) -> None:
    """Raise unless the file at each ``path`` has all required columns, in its schema or as partition columns.

    Executors read the footers and return only suspect files: those that are missing a column
    or that Arrow cannot open. Each is then rechecked with Spark's reader, so storage accessible
    only through the Hadoop configuration is validated just as strictly, though more slowly.
    """
    spark, last_path = paths_df.sparkSession, ""
    while True:
        unchecked_df = paths_df.select("path").filter(col("path") > last_path)
        suspect_df = unchecked_df.mapInArrow(
            partial(_filter_suspect_files, columns=columns), "path string"
        )
        suspect_paths = [
            path for (path,) in suspect_df.orderBy("path").take(DOUBTS_AT_ONCE)
        ]
        run_concurrently(
            spark,
            [partial(_require_in_file, spark, path, columns) for path in suspect_paths],
        )
        if len(suspect_paths) < DOUBTS_AT_ONCE:
            return
        last_path = suspect_paths[-1]


def _require_in_file(spark: SparkSession, path: str, columns: Sequence[str]) -> None:
    escaped_path = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
    if missing_columns := _find_missing_columns(
        path, spark.read.parquet(escaped_path).columns, columns
    ):
        raise MissingColumnsError(
            f"{path} lacks the column {' and the column '.join(missing_columns)}"
        )


def _find_missing_columns(
    path: str, file_columns: Iterable[str], columns: Sequence[str]
) -> list[str]:
    file_columns = set(map(str.lower, file_columns))
    return [
        column
        for column in columns
        if column not in file_columns and f"/{column}=" not in path
    ]


def _filter_suspect_files(
    batches: Iterator[pa.RecordBatch], columns: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    resolve_uri = cache(FileSystem.from_uri)

    def is_suspect(path: str) -> bool:
        dir_uri, _, name = re.sub("^s3a:", "s3:", path).rpartition("/")
        try:
            fs, dir_path = resolve_uri(quote(dir_uri, safe="/:@"))
            return bool(
                _find_missing_columns(
                    path,
                    pq.read_schema(f"{dir_path}/{name}", filesystem=fs).names,
                    columns,
                )
            )
        except (OSError, pa.ArrowException):
            return True

    with ThreadPoolExecutor(MAX_CONCURRENT_FOOTER_READS) as pool:
        for batch in batches:
            yield batch.filter(
                pa.array(pool.map(is_suspect, batch["path"].to_pylist()), pa.bool_())
            )
