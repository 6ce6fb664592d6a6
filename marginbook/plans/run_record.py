"""Run metadata for the main job: what each run loaded, imputed and wrote."""

import json
import logging
from dataclasses import asdict
from datetime import date

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, when

from marginbook.operators import loads
from marginbook.plans.books import Books
from marginbook.session import run_concurrently
from marginbook.sources import files
from marginbook.sources.scratch import materialize
from marginbook.sources.sinks import write_table, write_text

logger = logging.getLogger(__name__)

LOAD_COUNTS_PATH = "tables/load_counts"


def read_record(spark: SparkSession, folder: str) -> dict:
    """Read a completed run's input path, report date, settings and ``counts``."""
    return json.loads(files.read(spark, f"{folder}/run.json"))


def read_load_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Read a completed run's per-file load counts."""
    return spark.read.parquet(f"{folder}/{LOAD_COUNTS_PATH}")


class RunRecord:
    """Collects row counts as observed metrics on a run's existing writes, avoiding extra scans.

    Counts are observed in the write tasks, which Spark accumulates exactly once regardless of retries.
    A count observed before a shuffle would be inflated whenever a lost executor's tasks are recomputed.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.counts: dict[str, int] = {}

    def store(
        self,
        df: DataFrame,
        name: str | None = None,
        partition_by: str | None = None,
        **counts: Column,
    ) -> DataFrame:
        """Write ``df`` to the run's folder, or to scratch storage if ``name`` is omitted, and record the ``counts``."""
        observation = Observation()
        df = df.observe(
            observation, *(count.alias(label) for label, count in counts.items())
        )
        stored_df = (
            write_table(df, f"{self.folder}/{name}", partition_by)
            if name
            else materialize(df, partition_by)
        )
        self.counts |= {label: value or 0 for label, value in observation.get.items()}
        return stored_df

    def load(self, books: Books) -> DataFrame:
        """Scan the timesheet and registers once each, and return per-file load counts."""

        def materialize_aggregates(
            aggregates: DataFrame, partition_by: str
        ) -> DataFrame:
            entry_count = when(col("tallied_by") == "department", col("entries"))
            uncoded_count = F.sum(when(isnull("project_code"), entry_count))
            return self.store(
                aggregates,
                None,
                partition_by,
                entries=F.sum(entry_count),
                uncoded_entries=uncoded_count,
            )

        file_entries, register_rows = run_concurrently(
            self.spark,
            [
                lambda: books.store_tallies(
                    ["source_file"], materialize_aggregates
                ).tallies("source_file"),
                lambda: books.store_registers(
                    lambda df: self.store(df, **loads.register_counts())
                ),
            ],
        )
        logger.info("loaded %s", self.counts)
        return loads.load_counts(file_entries, register_rows)

    def audit(self, load_counts: DataFrame, previous_run: str | None) -> None:
        """Write per-file load counts and warn if any dropped since the previous run. Warnings do not fail the run."""
        current_counts = write_table(load_counts, f"{self.folder}/{LOAD_COUNTS_PATH}")
        if previous_run and files.exists(
            self.spark, f"{previous_run}/{LOAD_COUNTS_PATH}"
        ):
            decreased_counts = loads.compare_loads(
                read_load_counts(self.spark, previous_run), current_counts
            ).filter("shrunk")
            warnings = self.store(
                decreased_counts.drop("shrunk"),
                "tables/load_warnings",
                load_warnings=F.count("*"),
            )
            if count := self.counts["load_warnings"]:
                report_path = f"{self.folder}/reports/load_warnings"
                write_text(loads.format_load_warnings(warnings), report_path)
                logger.warning(
                    "%d counts are below the previous run's; see %s", count, report_path
                )

    def close(self, books: Books, report_date: date) -> None:
        """Write ``run.json`` with the metadata needed to audit the run, reproduce it, or find its Spark logs."""
        metadata = {
            "input": books.folder,
            "report_date": str(report_date),
            "counts": dict(sorted(self.counts.items())),
            "settings": asdict(books.settings),
            "spark_application": self.spark.sparkContext.applicationId,
        }
        files.create(
            self.spark,
            f"{self.folder}/run.json",
            json.dumps(metadata, indent=2, ensure_ascii=False),
        )
