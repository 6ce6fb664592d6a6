"""Row counts loaded from each workbook, and checks for volume drops since the previous run."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count_if, lit

from marginbook.functions.arithmetic import total
from marginbook.functions.formatting import text
from marginbook.operators.registers import is_complete

FILE_COLUMN = "source_file"
# A drop in these measures indicates missing rows; a drop in the others means data quality issues were fixed.
VOLUME_MEASURES = ("entries", "gs_projects", "iss_projects")
MEASURES = (*VOLUME_MEASURES, "uncoded_rows", "incomplete_projects")


def register_counts() -> dict[str, Column]:
    """Return named count expressions over register rows with numeric amounts, with or without a project code."""
    has_code = col("project_code").isNotNull()
    project_type = col("project_type")
    return {
        "gs_projects": count_if(has_code & (project_type == "GS")),
        "iss_projects": count_if(has_code & (project_type == "ISS")),
        "uncoded_rows": count_if(~has_code),
        "incomplete_projects": count_if(has_code & ~is_complete()),
    }


def load_counts(file_entries: DataFrame, register_rows: DataFrame) -> DataFrame:
    """Return the ``count`` of each ``measure`` per non-empty file, plus run totals with a null source file."""
    count_exprs = (expr.alias(name) for name, expr in register_counts().items())
    partial_counts = register_rows.groupBy(FILE_COLUMN).agg(*count_exprs)
    partial_counts = partial_counts.unionByName(
        file_entries.select(FILE_COLUMN, "entries"), allowMissingColumns=True
    )
    totals = [total(measure).alias(measure) for measure in MEASURES]
    run_totals = partial_counts.agg(
        lit(None).cast("string").alias(FILE_COLUMN), *totals
    )
    return (
        partial_counts.groupBy(FILE_COLUMN)
        .agg(*totals)
        .union(run_totals)
        .unpivot(FILE_COLUMN, list(MEASURES), "measure", "count")
    )


def compare_loads(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Compare the ``load_counts`` of two runs and flag volume drops as ``shrunk``. A missing file counts as 0."""
    count_columns = ("previous_count", "current_count")
    previous_counts, current_counts = (
        df.withColumnRenamed("count", name)
        for df, name in zip((previous, current), count_columns)
    )
    combined = previous_counts.unionByName(current_counts, allowMissingColumns=True)
    comparison = combined.groupBy(FILE_COLUMN, "measure").agg(
        *(total(name).alias(name) for name in count_columns)
    )
    is_volume_drop = col("measure").isin(*VOLUME_MEASURES) & (
        col("current_count") < col("previous_count")
    )
    return comparison.withColumn("shrunk", is_volume_drop)


def format_load_warnings(volume_drops: DataFrame) -> DataFrame:
    """Format a warning line for each volume drop. Run totals have a null source file, so they sort first."""
    file_label = coalesce(FILE_COLUMN, lit("All files"))
    line = text(
        file_label,
        ": ",
        col("measure"),
        " fell from ",
        col("previous_count"),
        " to ",
        col("current_count"),
    )
    return volume_drops.select(FILE_COLUMN, "measure", line.alias("line"))
