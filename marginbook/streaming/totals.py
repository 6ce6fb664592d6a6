"""Streaming aggregations: weekly activity, department spend and monthly history alerts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, window

from marginbook.functions.dates import month_start
from marginbook.operators.costing import with_labor_cost
from marginbook.operators.joins import unseen
from marginbook.operators.periods import alerts
from marginbook.operators.weeks import weekly_totals
from marginbook.plans.books import Books
from marginbook.sources.buckets import BucketedTable, KeyedTable, get_affected_buckets
from marginbook.sources.history import read_current_rows
from marginbook.sources.versions import BatchTable
from marginbook.streaming.monitor import StreamingJob, RunningTotalsJob, batch_cache

WEEK_CODES_SCHEMA = {"week": "string", "project_code": "string"}
WEEKLY_ACTIVITY_SCHEMA = {
    "week": "string",
    "entries": "bigint",
    "total_hours": "double",
    "active_projects": "bigint",
}
SPEND_SCHEMA = {
    "department": "string",
    "window_start": "timestamp",
    "window_end": "timestamp",
    "entries": "bigint",
    "total_hours": "double",
    "labor_cost": "double",
}
ALERTS_SCHEMA = {
    "month_start": "date",
    "alert": "string",
    "severity": "string",
    "row_count": "bigint",
    "total_loss": "decimal(25,2)",
}


class WeeklyActivity(StreamingJob):
    """Maintains each week's hours and exact count of active projects from a stream of entries.

    A table tracks the project codes seen each week, so a batch adds only new codes to the count.
    It has one row per week and code, which avoids skew from busy weeks, and is bucketed by week,
    so a batch reads only the buckets for its own weeks.
    """

    name = "weeks"

    def __init__(self, books: Books, folder: str):
        super().__init__(books, folder)
        self.week_codes = BucketedTable(
            self.spark, f"{folder}/week_codes", WEEK_CODES_SCHEMA, "week"
        )
        merge_exprs = [
            F.sum(column).alias(column)
            for column in WEEKLY_ACTIVITY_SCHEMA
            if column != "week"
        ]
        self.weeks = KeyedTable(
            self.spark, f"{folder}/weeks", WEEKLY_ACTIVITY_SCHEMA, ["week"], merge_exprs
        )

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(*WEEK_CODES_SCHEMA, "hours")

    def store(self, batch_df: DataFrame, batch: str) -> None:
        with batch_cache() as cache:
            agg_exprs = (count("*").alias("entries"), F.sum("hours").alias("hours"))
            totals_df = cache(batch_df.groupBy(*WEEK_CODES_SCHEMA).agg(*agg_exprs))
            existing_df = self.week_codes.read(get_affected_buckets(totals_df, "week"))
            self.week_codes.append(
                unseen(totals_df, existing_df, list(WEEK_CODES_SCHEMA)).dropna(), batch
            )
            new_codes_df = self.week_codes.read_batch(batch)
            increments_df = totals_df.drop("project_code").unionByName(
                new_codes_df, allowMissingColumns=True
            )
            self.weeks.upsert(weekly_totals(increments_df), batch)

    def read(self) -> DataFrame:
        return self.weeks.read()


class DepartmentSpend(RunningTotalsJob):
    """Maintains each department's hours and cost over sliding windows of seven UTC days from a stream of entries."""

    name = "spend"

    def __init__(self, books: Books, folder: str):
        super().__init__(books, folder)
        self.windows = KeyedTable(
            self.spark,
            f"{folder}/windows",
            SPEND_SCHEMA,
            ["department", "window_start"],
        )

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return (
            stream_df.filter(col("department").isNotNull())
            .groupBy("department", window("received_at", "7 days", "1 day"))
            .agg(count("*").alias("entries"), F.sum("hours").alias("hours"))
        )

    def store(self, batch_df: DataFrame, batch: str) -> None:
        costed_df = with_labor_cost(batch_df, self.books.salaries)
        window_bounds = ("window.start AS window_start", "window.end AS window_end")
        self.windows.upsert(
            costed_df.selectExpr("*", "hours AS total_hours", *window_bounds), batch
        )

    def read(self) -> DataFrame:
        return self.windows.read()


class HistoryAlerts(RunningTotalsJob):
    """Maintains each report month's alerts from a stream of project snapshots."""

    name = "alerts"
    source = "project_snapshots"

    def __init__(self, books: Books, folder: str):
        super().__init__(books, folder)
        self.alerts = KeyedTable(
            self.spark, f"{folder}/alerts", ALERTS_SCHEMA, ["month_start", "alert"]
        )

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return alerts(
            stream_df.withColumn("month_start", month_start("report_date")),
            by=["month_start"],
        )

    def store(self, batch_df: DataFrame, batch: str) -> None:
        self.alerts.upsert(batch_df, batch)

    def read(self) -> DataFrame:
        return self.alerts.read()


class StoredHistoryAlerts(StreamingJob):
    """Maintains each report month's alerts from the batches committed to the books' history.

    The job streams the history's commit markers, so it never sees a partially written batch. Each batch
    is read once, aggregated into alerts per report date and stored under its original batch name. A run
    that overwrites a date therefore replaces that date's earlier alerts as well as its snapshots.
    """

    name = "history-alerts"

    def __init__(self, books: Books, folder: str):
        super().__init__(books, folder)
        self.snapshots = books.history.projects.stored
        self.by_date = BatchTable(
            self.spark,
            f"{folder}/alerts_by_date",
            {**ALERTS_SCHEMA, "report_date": "date"},
        )
        self.by_month = BatchTable(
            self.spark, f"{folder}/alerts_by_month", ALERTS_SCHEMA
        )

    def arrivals(self, files_per_batch: int) -> DataFrame:
        return self.snapshots.markers()

    def admit(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        return batch_df

    def store(self, batch_df: DataFrame, batch: str) -> None:
        processed_batches = self.by_date.batches()
        for version in (
            version
            for version in self.snapshots.versions()
            if version.label not in processed_batches
        ):
            snapshots_df = self.snapshots.read([version]).withColumn(
                "month_start", month_start("report_date")
            )
            self.by_date.append(
                alerts(snapshots_df, by=["month_start", "report_date"]), version.label
            )
        total_loss = (
            F.sum("total_loss").cast(ALERTS_SCHEMA["total_loss"]).alias("total_loss")
        )
        monthly_groups = read_current_rows(self.by_date).groupBy(
            "month_start", "alert", "severity"
        )
        self.by_month.append(
            monthly_groups.agg(F.sum("row_count").alias("row_count"), total_loss), batch
        )

    def read(self) -> DataFrame:
        return self.by_month.read(self.by_month.versions()[-1:]).drop("version")


def history_alerts(books: Books, folder: str) -> StreamingJob:
    """Create the alert job for the books' history, falling back to the data folder's snapshot table."""
    return (StoredHistoryAlerts if books.history else HistoryAlerts)(books, folder)
