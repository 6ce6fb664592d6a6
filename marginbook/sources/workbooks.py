"""Validate uploaded workbooks, select the latest upload of each file, and extract raw rows."""

from collections.abc import Callable
from dataclasses import asdict
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    map_entries,
    regexp_replace,
    sequence,
    struct,
    substr,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from marginbook.operators.joins import lookup_join
from marginbook.settings import SheetNames
from marginbook.sources import files, xlsx
from marginbook.sources.schemas import REGISTER_CELLS, TABLES, TIMESHEET_CELLS
from marginbook.sources.scratch import materialize
from marginbook.sources.tables import (
    conform_to_schema,
    create_file_stream_reader,
    read_table,
)

ACCEPTED = "accepted"
XLSX_FILES = {"pathGlobFilter": "*.xlsx", "recursiveFileLookup": "true"}
DELIVERY_FOLDER = "(?<![^/])delivery=[^/]*/"
# The target input table and the retained columns for each sheet.
SHEET_TABLES = {"timesheet": "timesheet", "gs": "gs_register", "iss": "iss_register"}
SHEET_CELLS = {
    "timesheet": TIMESHEET_CELLS,
    "gs": REGISTER_CELLS,
    "iss": REGISTER_CELLS,
}

QUARANTINE_SCHEMA = {**TABLES["workbooks"], "verdict": "string"}
RAW_ROWS_SCHEMA = {
    "upload_id": "bigint",
    "sheet": "string",
    "row_no": "bigint",
    "source_file": "string",
    **dict.fromkeys(xlsx.CELLS, "string"),
}


def read_workbook_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read the xlsx files in a folder as uploads."""
    binary_df = spark.read.options(**XLSX_FILES).load(folder, "binaryFile")
    return as_uploads(binary_df, files.list_input_files(binary_df), folder)


def watch_workbook_folder(
    spark: SparkSession, folder: str, files_per_batch: int
) -> DataFrame:
    """Recursively stream the xlsx files in a folder, for use with ``as_uploads``. Each path is read once.

    Files must appear atomically: copy each under another extension, then rename it once it is complete.
    """
    if not files.exists(spark, folder):
        raise FileNotFoundError(f"there is no folder {folder} to watch")
    schema = "path string, modificationTime timestamp, length long, content binary"
    return (
        create_file_stream_reader(spark, files_per_batch)
        .options(**XLSX_FILES)
        .load(folder, "binaryFile", schema)
    )


def as_uploads(binary_df: DataFrame, listing_df: DataFrame, folder: str) -> DataFrame:
    """Convert files to uploads, with the relative path as ``source_file`` and modification time as ``received_at``.

    Path segments such as ``delivery=2024-10-05`` are stripped from the name, so a file can be resent without
    overwriting it. The upload id is a hash of the path and modification time, so it is stable across runs.
    Zero-byte files appear in ``listing_df`` but have no row in ``binary_df``; they still count as uploads.
    """
    root = files.qualify_path(binary_df.sparkSession, folder).rstrip("/")
    relative_path = substr(
        regexp_replace("path", r"^(\w+):///", "$1:/"), lit(len(root) + 2)
    )
    contents_df, listing_df = (
        df.withColumn("path", relative_path) for df in (binary_df, listing_df)
    )
    empty_files_df = listing_df.join(contents_df, "path", "left_anti").withColumn(
        "content", lit(b"")
    )
    return contents_df.unionByName(empty_files_df, allowMissingColumns=True).select(
        xxhash64("path", "modificationTime").alias("upload_id"),
        regexp_replace("path", DELIVERY_FOLDER, "").alias("source_file"),
        col("modificationTime").alias("received_at"),
        "content",
    )


def sheet_cell(sheet: str, name: str) -> Column:
    """Return the raw cell column for a sheet's named field."""
    return col(xlsx.CELLS[SHEET_CELLS[sheet].index(name)])


def sheet_table(raw_df: DataFrame, sheet: str) -> DataFrame:
    """Select one sheet's raw rows and rename the cell columns to match its input table."""
    renamed_df = raw_df.where(col("sheet") == sheet).withColumnsRenamed(
        dict(zip(xlsx.CELLS, SHEET_CELLS[sheet]))
    )
    return renamed_df.drop("sheet", *xlsx.CELLS)


def arrival_order(*columns: str) -> Column:
    """Wrap the columns in a struct ordered by ``received_at``, then ``upload_id``, so its max is the latest upload."""
    return struct("received_at", "upload_id", *columns)


class Uploads:
    """A set of uploaded workbooks, parsed once and reused across queries.

    Each file is parsed by a single task, since zip archives are not splittable; the format limits a
    sheet to about a million rows. Rows are streamed out, and downstream processing is distributed by
    row. ``persist_fn`` controls how parsed rows and validation results are persisted between uses, and
    ``origin`` identifies where the files came from.
    """

    def __init__(
        self,
        uploads: DataFrame,
        sheets: SheetNames = SheetNames(),
        persist_fn: Callable[[DataFrame], DataFrame] = materialize,
        held_string_bytes: int = xlsx.SHARED_STRING_CACHE_BYTES,
        origin: str = "workbooks",
    ):
        self.origin = origin
        self._uploads = uploads
        self._keep = persist_fn
        self._unpack = partial(
            xlsx.unpack_uploads,
            sheet_names=asdict(sheets),
            held_bytes=held_string_bytes,
        )

    @cached_property
    def _unpacked(self) -> DataFrame:
        contents_df = self._uploads.select("upload_id", "source_file", "content")
        # Spark sizes partitions by bytes, which underestimates the cost of parsing xlsx files.
        parallelism = contents_df.sparkSession.sparkContext.defaultParallelism
        if contents_df.rdd.getNumPartitions() < parallelism:
            contents_df = contents_df.repartition(parallelism, "upload_id")
        df = self._keep(
            contents_df.mapInArrow(self._unpack, from_arrow_schema(xlsx.ROW_SCHEMA))
        )
        if not (unresolved_df := df.where("references IS NOT NULL")).isEmpty():
            resolved_df = self._keep(
                _with_shared_strings(
                    unresolved_df, df.where(col("sheet") == xlsx.SHARED_STRING)
                )
            )
            df = df.where("references IS NULL").unionByName(
                resolved_df, allowMissingColumns=True
            )
        df = df.where(col("sheet") != xlsx.SHARED_STRING)
        timesheet_only_cells = xlsx.CELLS[len(REGISTER_CELLS) :]
        df = df.withColumns(
            {
                cell: when(col("sheet") == "timesheet", col(cell))
                for cell in timesheet_only_cells
            }
        )
        return df.withColumn(
            "is_data", (col("row_no") > 0) & coalesce(*xlsx.CELLS).isNotNull()
        )

    @cached_property
    def verdicts(self) -> DataFrame:
        """Each upload's validation result (``verdict``), with per-sheet row counts for accepted uploads."""
        sheet = col("sheet")
        sheet_stats_df = self._unpacked.groupBy("upload_id").agg(
            bool_or(sheet == xlsx.END_OF_FILE).alias("readable"),
            *(
                F.max(when(sheet == name, col("width"))).alias(f"{name}_width")
                for name in SHEET_CELLS
            ),
            *(
                count_if((sheet == name) & col("is_data")).alias(f"{name}_rows")
                for name in SHEET_CELLS
            ),
        )
        timesheet_width, gs_width, iss_width = (
            col(f"{name}_width") for name in SHEET_CELLS
        )
        verdict = (
            when(~col("readable").eqNullSafe(True), "unreadable")
            .when(
                timesheet_width.isNull() | gs_width.isNull() | iss_width.isNull(),
                "missing_sheet",
            )
            .when(timesheet_width != len(TIMESHEET_CELLS), "timesheet_width")
            .when(least(gs_width, iss_width) < len(REGISTER_CELLS), "register_width")
            .otherwise(ACCEPTED)
        )
        row_counts = (
            when(verdict == ACCEPTED, col(f"{name}_rows")).alias(f"{name}_rows")
            for name in SHEET_CELLS
        )
        joined_df = self._uploads.drop("content").join(
            sheet_stats_df, "upload_id", "left"
        )
        return self._keep(
            joined_df.select(
                "upload_id",
                "source_file",
                "received_at",
                verdict.alias("verdict"),
                *row_counts,
            )
        )

    def accepted(self) -> DataFrame:
        """Return the validation results of the accepted uploads."""
        return self.verdicts.where(col("verdict") == ACCEPTED)

    def rejected(self) -> DataFrame:
        """Return the uploads that failed validation, with their content and rejection reason."""
        return self._uploads.join(self._rejections(), "upload_id")

    def raw_rows(self) -> DataFrame:
        """Return the data rows of all accepted uploads. Blank rows are dropped without renumbering the rest."""
        return (
            self._unpacked.where("is_data")
            .join(self._rejections(), "upload_id", "left_anti")
            .select(*RAW_ROWS_SCHEMA)
        )

    def newest(self) -> DataFrame:
        """Return the id and timestamp of the latest accepted upload for each file."""
        latest_df = (
            self.accepted()
            .groupBy("source_file")
            .agg(F.max(arrival_order()).alias("newest"))
        )
        return latest_df.select("source_file", "newest.*")

    def newest_tables(self) -> dict[str, DataFrame]:
        """Return the timesheet and registers from each file's latest accepted upload, keyed by table name."""
        return self.tables_of(self.newest())

    def tables_of(self, selected_df: DataFrame) -> dict[str, DataFrame]:
        """Return the timesheet and registers for the given upload ids and timestamps, keyed by table name."""
        raw_df = (
            self._unpacked.where("is_data")
            .select(*RAW_ROWS_SCHEMA)
            .join(selected_df.drop("source_file"), "upload_id")
        )
        return {
            table: conform_to_schema(sheet_table(raw_df, sheet), table)
            for sheet, table in SHEET_TABLES.items()
        }

    def _rejections(self) -> DataFrame:
        return self.verdicts.where(col("verdict") != ACCEPTED).select(
            "upload_id", "verdict"
        )


def open_uploads(
    spark: SparkSession,
    data_dir: str,
    xlsx_dir: str | None = None,
    sheets: SheetNames = SheetNames(),
) -> Uploads:
    """Load uploads from ``xlsx_dir`` if given, otherwise from the ``workbooks`` table in ``data_dir``."""
    if xlsx_dir:
        return Uploads(
            read_workbook_folder(spark, xlsx_dir),
            sheets,
            origin=files.qualify_path(spark, xlsx_dir),
        )
    return Uploads(read_table(spark, data_dir, "workbooks"), sheets)


def _with_shared_strings(df: DataFrame, shared_strings_df: DataFrame) -> DataFrame:
    """Resolve references to shared strings that the parsing task emitted as rows instead of caching."""
    output_columns = [column for column in df.columns if column != "references"]
    distinct_df = df.groupBy(
        *output_columns, map_entries("references").alias("references")
    ).agg(count("*").alias("copies"))
    references_df = distinct_df.select(
        "*", inline("references").alias("column", "index")
    )
    lookup_df = shared_strings_df.selectExpr(
        "upload_id", "row_no AS index", "cell_1 AS text"
    )
    column, text = col("column"), col("text")
    resolved_df = (
        lookup_join(references_df, lookup_df, ["upload_id", "index"])
        .groupBy(distinct_df.columns)
        .agg(
            F.max(when(text.isNotNull(), column)).alias("widest"),
            *(
                F.max(when(column == position, text)).alias(f"shared_{cell}")
                for position, cell in enumerate(xlsx.CELLS, 1)
            ),
        )
    )
    updates = {cell: coalesce(f"shared_{cell}", cell) for cell in xlsx.CELLS}
    updates["width"] = greatest("width", "widest")
    return (
        resolved_df.withColumns(updates)
        .select(*output_columns, explode(sequence(lit(1), "copies")))
        .select(output_columns)
    )
