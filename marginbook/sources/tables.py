"""Batch and streaming readers for the input tables in a data folder."""

import json
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, timestamp_millis
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from marginbook.sources import files
from marginbook.sources.footers import MissingColumnsError, require_columns
from marginbook.sources.schemas import TABLES, Schema, to_ddl

# Never occurs in real data: U+FDD0 is a Unicode noncharacter reserved for internal use.
NULL_SENTINEL = "\ufdd0absent"
CSV_OPTIONS = {
    # Fields may contain commas, doubled quotes and line breaks.
    "multiLine": "true",
    "escape": '"',
    # All files must have the same header.
    "header": "true",
    "enforceSchema": "false",
    "mode": "FAILFAST",
    # Read an unquoted empty field as null and a quoted one as an empty string.
    "nullValue": NULL_SENTINEL,
}
SINGLE_LINE_CSV_OPTIONS = CSV_OPTIONS | {
    "multiLine": "false",
    # Parse every field, so that a record split by a line break fails the job.
    "columnPruning": "false",
}
FILES_PER_BATCH = 10_000

# Parquet schema inference triggers a Spark job, so single-file schemas are cached until the file changes.
_file_schemas: dict[tuple[str, tuple[int, int]], StructType] = {}


def conform_to_schema(
    df: DataFrame, name: str, keep_extra_columns: bool = False
) -> DataFrame:
    """Select and cast the columns in the named table's schema, optionally keeping extra columns."""
    schema, input_columns = TABLES[name], df.columns
    if missing := [column for column in schema if column not in input_columns]:
        raise MissingColumnsError(f"{name} lacks the columns {', '.join(missing)}")
    cast_exprs = [
        f"CAST({column} AS {dtype}) AS {column}" for column, dtype in schema.items()
    ]
    extra_exprs = [f"* EXCEPT ({', '.join(schema)})"] if keep_extra_columns else []
    return df.selectExpr(*cast_exprs, *extra_exprs)


def read_table(
    spark: SparkSession,
    folder: str,
    name: str,
    keep_extra_columns: bool = False,
    single_line_csv: bool = False,
) -> DataFrame:
    """Read ``<name>.parquet``, falling back to ``<name>.csv``. Either may be a file or a folder of files.

    The read fails if any file is missing a column. Each CSV file is read by a single task, since
    fields may contain line breaks. Set ``single_line_csv`` if none do, so that large files can be
    split across tasks.
    """
    parquet_path = f"{folder}/{name}.parquet"
    csv_path = f"{folder}/{name}.csv"
    if signature := files.get_file_signature(spark, parquet_path):
        df = spark.read.load(
            parquet_path, "parquet", _file_schemas.get((parquet_path, signature))
        )
        _file_schemas[parquet_path, signature] = df.schema
    elif files.exists(spark, csv_path) and not files.exists(spark, parquet_path):
        df = spark.read.options(
            **SINGLE_LINE_CSV_OPTIONS if single_line_csv else CSV_OPTIONS
        ).csv(csv_path)
        non_string_columns = [
            column
            for column, dtype in TABLES[name].items()
            if dtype != "string" and column in df.columns
        ]
        df = df.replace("", None, non_string_columns)
    else:
        df = spark.read.parquet(parquet_path)
        require_columns(files.list_input_files(df), list(TABLES[name]))
    return conform_to_schema(df, name, keep_extra_columns)


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream existing and newly arriving Parquet files from ``<name>.parquet``."""
    if not files.exists(spark, f"{folder}/{name}.parquet"):
        raise FileNotFoundError(f"there is no {name}.parquet in {folder} to watch")
    # A plain path would have to be a folder; a glob may also match a single file.
    return (
        create_file_stream_reader(spark, files_per_batch)
        .schema(to_ddl(TABLES[name]))
        .parquet(f"{folder}/{{{name}.parquet}}")
    )


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int
) -> DataStreamReader:
    """Create a stream reader that splits a backlog into micro-batches, limiting the work lost on interruption."""
    # By default, Spark skips files modified more than a week before the latest file.
    return spark.readStream.options(
        maxFileAge="36500d", maxFilesPerTrigger=files_per_batch
    )


def list_batch_files(
    spark: SparkSession, checkpoint_dir: str, batch_id: int
) -> DataFrame:
    """Return the ``path`` and ``modificationTime`` of the input files in one micro-batch of a file stream.

    The batch's rows cannot identify them all: aggregates have no source file, and empty files have no
    rows. They are instead read from the file source log that Spark checkpoints to replay the batch.
    """

    def read_log_offset(batch_number: int) -> int:
        return json.loads(
            files.read(spark, f"{checkpoint_dir}/offsets/{batch_number}").splitlines()[
                -1
            ]
        )["logOffset"]

    offsets = range(
        read_log_offset(batch_id - 1) + 1 if batch_id else 0,
        read_log_offset(batch_id) + 1,
    )
    log_paths = [
        f"{checkpoint_dir}/sources/0/{{{offset},{offset}.compact}}"
        for offset in offsets
    ]
    log_df = spark.read.json(
        log_paths, "path string, timestamp long, batchId long"
    ).where(col("batchId").isin(*offsets))
    return log_df.select(
        files.decoded("path").alias("path"),
        timestamp_millis("timestamp").alias("modificationTime"),
    )


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: Schema
) -> DataFrame:
    """Create a small DataFrame from Python rows via Arrow, so reading it needs no Python worker."""
    spark_schema = StructType.fromDDL(to_ddl(schema))
    records = [dict(zip(schema, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
