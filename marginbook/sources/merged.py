"""A working copy of the timesheet and registers, into which uploads are upserted by source file."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    inline,
    lit,
    struct,
    when,
)

from marginbook.functions.cells import coerce_number
from marginbook.session import run_concurrently
from marginbook.sources.buckets import (
    BucketedTable,
    get_all_buckets,
    get_affected_buckets,
)
from marginbook.sources.schemas import TABLES, Schema
from marginbook.sources.scratch import materialize
from marginbook.sources.workbooks import (
    SHEET_TABLES,
    Uploads,
    arrival_order,
    sheet_cell,
)

# The column summed as each sheet's control total, for reconciliation after a merge.
CONTROL_TOTALS = {"timesheet": "hours", "gs": "contract_price", "iss": "contract_price"}
FILES_SCHEMA = {
    "source_file": "string",
    "was_loaded": "boolean",
    "newest": "struct<received_at timestamp, upload_id bigint>",
    "sheets": "array<struct<sheet string, row_count bigint, total double>>",
}


class MergedFiles:
    """The three merged tables and their file manifest in one folder, all bucketed by source file.

    The first merge copies the base tables. Later merges rewrite only the buckets of files that have
    a newer upload. The manifest is written last, so an interrupted merge can safely be rerun.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._files = self._table("files", FILES_SCHEMA)

    def exists(self) -> bool:
        """Return whether the folder contains a completed merge."""
        return bool(self._files.batches())

    def read(self, name: str, schema: Schema | None = None) -> DataFrame:
        """Read a merged table, by default omitting columns that the jobs do not use."""
        return self._table(name, schema or TABLES[name]).read().drop("version")

    def overview(self) -> DataFrame:
        """Return the upload id, merge ``action``, row count and control total per file and non-empty sheet."""
        action = (
            when(col("newest").isNull(), "kept")
            .when(col("was_loaded"), "replaced")
            .otherwise("added")
        )
        sheets_df = self._files.read().select("*", inline("sheets"))
        return sheets_df.select(
            "source_file",
            "sheet",
            "newest.upload_id",
            action.alias("action"),
            "row_count",
            "total",
        )

    def merge(
        self, uploads: Uploads, base_tables: Mapping[str, DataFrame], batch: str
    ) -> None:
        """Replace each file's rows with its latest accepted upload, unless that or a newer one is already merged."""
        is_first_merge = not self.exists()
        manifest_df = self._files.read().drop("version")
        is_newer = col("newest").isNull() | (arrival_order() > col("newest"))
        candidates_df = uploads.newest().join(
            manifest_df.select("source_file", "newest"), "source_file", "left"
        )
        new_uploads_df = materialize(candidates_df.filter(is_newer).drop("newest"))
        buckets = (
            get_all_buckets(self.spark)
            if is_first_merge
            else get_affected_buckets(new_uploads_df, "source_file")
        )
        if not buckets:
            return
        incoming_tables = uploads.tables_of(new_uploads_df)

        def upsert_table(sheet: str, name: str) -> DataFrame:
            table = self._table(name, dict(base_tables[name].dtypes))
            existing_df = base_tables[name] if is_first_merge else table.read(buckets)
            unchanged_df = existing_df.join(new_uploads_df, "source_file", "left_anti")
            table.rewrite(
                buckets,
                unchanged_df.unionByName(
                    incoming_tables[name], allowMissingColumns=True
                ),
                batch,
            )
            return existing_df.select(
                "source_file",
                lit(sheet).alias("sheet"),
                col(CONTROL_TOTALS[sheet]).alias("cell"),
            )

        # Aggregating the pre-merge rows yields the unchanged files' totals and the base file names in one scan.
        control_dfs = run_concurrently(
            self.spark, [partial(upsert_table, *args) for args in SHEET_TABLES.items()]
        )
        existing_totals_df = _compute_control_totals(
            reduce(DataFrame.union, control_dfs)
        )
        existing_files_df = self._files.read(buckets).drop("sheets", "version")
        if is_first_merge:
            existing_files_df = existing_files_df.unionByName(
                existing_totals_df.withColumn("was_loaded", lit(True)),
                allowMissingColumns=True,
            )
        else:
            existing_files_df = existing_files_df.join(
                existing_totals_df, "source_file", "left"
            )
        new_totals_df = _compute_control_totals(
            _select_control_cells(uploads, new_uploads_df)
        ).withColumnRenamed("sheets", "new_sheets")
        updates_df = new_uploads_df.select(
            "source_file", arrival_order().alias("winner")
        ).join(new_totals_df, "source_file", "left")
        sheets = when(col("winner").isNull(), col("sheets")).otherwise(
            col("new_sheets")
        )
        joined_df = existing_files_df.join(updates_df, "source_file", "full")
        new_manifest_df = joined_df.withColumns(
            {"newest": coalesce("winner", "newest"), "sheets": sheets}
        )
        self._files.rewrite(buckets, new_manifest_df, batch)

    def _table(self, name: str, schema: Schema) -> BucketedTable:
        return BucketedTable(
            self.spark, f"{self.folder}/merged/{name}", schema, "source_file"
        )


def _select_control_cells(uploads: Uploads, selected_df: DataFrame) -> DataFrame:
    """Return the source file, sheet and control ``cell`` for each row of the selected uploads."""
    cell_exprs = (
        when(col("sheet") == sheet, sheet_cell(sheet, name))
        for sheet, name in CONTROL_TOTALS.items()
    )
    raw_df = uploads.raw_rows().join(selected_df, "upload_id", "left_semi")
    return raw_df.select("source_file", "sheet", coalesce(*cell_exprs).alias("cell"))


def _compute_control_totals(cells_df: DataFrame) -> DataFrame:
    """Collect per-sheet row counts and control totals into a ``sheets`` array for each non-null source file."""
    aggregations = count("*").alias("row_count"), F.sum(coerce_number("cell")).alias(
        "total"
    )
    totals_df = (
        cells_df.dropna(subset="source_file")
        .groupBy("source_file", "sheet")
        .agg(*aggregations)
    )
    return totals_df.groupBy("source_file").agg(
        collect_list(struct("sheet", "row_count", "total")).alias("sheets")
    )
