"""Row-level diffs between consecutive versions of a workbook."""

from collections.abc import Mapping
from functools import reduce
from itertools import zip_longest

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count_if, lag, lit, nullif

from marginbook.operators.joins import lookup_join
from marginbook.sources.scratch import materialize
from marginbook.sources.workbooks import SHEET_CELLS
from marginbook.sources.xlsx import CELLS

COMPARISON_KEYS = ("upload_id", "source_file", "previous_upload_id")


def diff_versions(
    accepted_uploads: DataFrame,
    raw_rows: DataFrame,
    loaded_tables: Mapping[str, DataFrame],
) -> DataFrame:
    """Return ``old_count`` and ``new_count`` per upload, sheet and row content, where the counts differ.

    A file's rows in ``loaded_tables`` (keyed by sheet), if any, serve as its baseline version.
    Row position is ignored, so a moved row is unchanged and an edited row is a delete plus an
    insert. Both versions are counted in a single aggregation, avoiding a row-to-row join.
    """
    loaded_files = reduce(
        DataFrame.union, (df.select("source_file") for df in loaded_tables.values())
    ).distinct()
    previous_id = lag("upload_id").over(
        Window.partitionBy("source_file").orderBy("received_at", "upload_id")
    )
    comparisons = materialize(
        accepted_uploads.withColumn("previous_upload_id", previous_id)
        .join(loaded_files.withColumn("was_loaded", lit(True)), "source_file", "left")
        .filter("previous_upload_id IS NOT NULL OR was_loaded")
        .select(*COMPARISON_KEYS)
    )

    def tag_version(df: DataFrame, is_new: bool) -> DataFrame:
        return df.select(*COMPARISON_KEYS, "sheet", *CELLS, lit(is_new).alias("is_new"))

    uploaded_rows = raw_rows.drop("source_file")
    first_uploads = comparisons.filter("previous_upload_id IS NULL")
    previous_rows = uploaded_rows.withColumnRenamed("upload_id", "previous_upload_id")
    tagged_dfs = [
        tag_version(
            lookup_join(uploaded_rows, comparisons, ["upload_id"], "inner"), True
        ),
        tag_version(
            lookup_join(previous_rows, comparisons, ["previous_upload_id"], "inner"),
            False,
        ),
        *(
            tag_version(
                lookup_join(
                    _as_raw_rows(df, sheet), first_uploads, ["source_file"], "inner"
                ).distinct(),
                False,
            )
            for sheet, df in loaded_tables.items()
        ),
    ]
    counts = count_if(~col("is_new")).alias("old_count"), count_if("is_new").alias(
        "new_count"
    )
    grouped = reduce(DataFrame.union, tagged_dfs).groupBy(
        *COMPARISON_KEYS, "sheet", *CELLS
    )
    return grouped.agg(*counts).filter("old_count <> new_count")


def _as_raw_rows(df: DataFrame, sheet: str) -> DataFrame:
    """Convert a loaded table to the raw workbook format, replacing empty strings with null and dropping blank rows."""
    values = (nullif(col(name), lit("")) for name in SHEET_CELLS[sheet])
    cells = (
        value.alias(cell)
        for cell, value in zip_longest(
            CELLS, values, fillvalue=lit(None).cast("string")
        )
    )
    return df.select("source_file", "row_no", lit(sheet).alias("sheet"), *cells).dropna(
        "all", subset=CELLS
    )
