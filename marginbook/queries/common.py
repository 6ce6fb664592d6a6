"""Shared defaults for the built-in queries."""

from contextlib import AbstractContextManager
from datetime import date

from pyspark.sql import SparkSession

from marginbook.functions.dates import Period
from marginbook.settings import REGISTER_ORDER
from marginbook.sources.scratch import new_scratch_path
from marginbook.sources.versions import new_version

# Default closing date for queries. Jobs default to the current date instead.
CLOSING_DATE = date(2024, 9, 30)
CLOSING_MONTH = Period.of(end=CLOSING_DATE)

PROJECT_ID_COLUMNS = (*REGISTER_ORDER, "project_code")


def run_folder(
    spark: SparkSession, output_dir: str | None
) -> AbstractContextManager[str]:
    """Return a context manager for a versioned output folder that supersedes earlier runs' outputs on exit."""
    return new_version(spark, output_dir or new_scratch_path(spark, "output"))
