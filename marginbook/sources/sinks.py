"""Parquet, text and JSON writers. Each requires a new path and never overwrites existing data."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import regexp_replace


def write_table(
    rows: DataFrame, path: str, partition_by: str | None = None, **options: str
) -> DataFrame:
    """Write the rows as Parquet and return a DataFrame backed by the written files."""
    rows.write.options(**options).parquet(path, partitionBy=partition_by)
    written_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return written_df.to(rows.schema.toNullable()) if partition_by else written_df


def write_text(df: DataFrame, path: str) -> None:
    """Write the ``line`` column as UTF-8 text, sorted by the other columns from left to right.

    A long report is split into several part files, ordered by file name. Line breaks inside a
    value are replaced with spaces, so each row produces exactly one line.
    """
    sort_columns = [column for column in df.columns if column != "line"]
    df.orderBy(*sort_columns).select(regexp_replace("line", r"\R", " ")).write.text(
        path
    )


def write_json(df: DataFrame, path: str) -> None:
    """Write one UTF-8 JSON object per row, including null fields."""
    df.write.json(path, ignoreNullFields=False, encoding="UTF-8")
