"""Streaming jobs that monitor project costs and budget overruns."""

from contextlib import ExitStack

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by, when
from pyspark.sql.streaming import StreamingQuery

from marginbook.functions.arithmetic import round_for_comparison, sum_hours
from marginbook.functions.dates import utc_day
from marginbook.operators.costing import (
    sum_labor_cost,
    compute_project_financials,
    with_pay_rates,
)
from marginbook.operators.joins import lookup_join
from marginbook.operators.registers import AMOUNT_COLUMNS, labor_budgets
from marginbook.plans.books import Books
from marginbook.session import run_once
from marginbook.settings import REGISTER_ORDER
from marginbook.sources.buckets import BucketedTable, KeyedTable, get_affected_buckets
from marginbook.sources.schemas import SHEET_POSITION
from marginbook.sources.tables import FILES_PER_BATCH
from marginbook.streaming.monitor import StreamingJob, RunningTotalsJob

CODE = "project_code"
INITIAL_LOAD_BATCH = "registers"
PROJECT_COSTS_SCHEMA = {
    "project_type": "string",
    **SHEET_POSITION,
    "project_code": "string",
    **dict.fromkeys(AMOUNT_COLUMNS, "double"),
    **dict.fromkeys(
        ("total_hours", "labor_cost", "profit", "profit_margin", "efficiency_score"),
        "double",
    ),
    "last_received_at": "timestamp",
}
BUDGETS_SCHEMA = {"project_code": "string", "budget": "double"}
DAILY_COSTS_SCHEMA = {"project_code": "string", "day": "date", "labor_cost": "double"}
OVERRUNS_SCHEMA = {
    "project_code": "string",
    "budget": "double",
    "overrun_date": "date",
    "cost_at_overrun": "double",
    "final_labor_cost": "double",
}


class CostMonitor(RunningTotalsJob):
    """Maintains each project's hours, cost, profit and margin from a stream of entries.

    The state store holds one row per project code. The registers are loaded once into a table bucketed
    by code. Each batch reads only the affected buckets and upserts only the affected projects.
    """

    name = "costs"

    def __init__(self, books: Books, folder: str):
        super().__init__(books, folder)
        self.costs = KeyedTable(
            self.spark,
            f"{folder}/project_costs",
            PROJECT_COSTS_SCHEMA,
            [*REGISTER_ORDER, CODE],
            bucket_by=CODE,
        )
        self._open = run_once(self._store_registers)

    def start(
        self, files_per_batch: int = FILES_PER_BATCH, **trigger
    ) -> StreamingQuery:
        """Start the query and load the registers while the first batch of entries is being aggregated."""
        with ExitStack() as on_failure:
            query = super().start(files_per_batch, **trigger)
            on_failure.callback(query.stop)
            self._open()
            on_failure.pop_all()
        return query

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return (
            with_pay_rates(stream_df, self.books.salaries)
            .groupBy("project_code")
            .agg(
                sum_hours("hours").alias("total_hours"),
                sum_labor_cost().alias("labor_cost"),
                F.max("received_at").alias("last_received_at"),
            )
        )

    def store(self, batch_df: DataFrame, batch: str) -> None:
        self._open()
        projects_df = self.costs.changes.read_batch(
            INITIAL_LOAD_BATCH, get_affected_buckets(batch_df, CODE)
        )
        project_totals_df = lookup_join(
            projects_df.select(*REGISTER_ORDER, CODE, *AMOUNT_COLUMNS),
            batch_df,
            [CODE],
            "inner",
        )
        self.costs.upsert(compute_project_financials(project_totals_df), batch)

    def read(self) -> DataFrame:
        return self.costs.read().drop(*AMOUNT_COLUMNS)

    def _store_registers(self) -> None:
        if INITIAL_LOAD_BATCH not in self.costs.changes.batches():
            initial_totals_df = self.books.projects(status=False).selectExpr(
                "*",
                "0D AS total_hours",
                "0D AS labor_cost",
                "timestamp(NULL) AS last_received_at",
            )
            self.costs.upsert(
                compute_project_financials(initial_totals_df), INITIAL_LOAD_BATCH
            )


class BudgetMonitor(StreamingJob):
    """Alerts on the first day a project code's cumulative labor cost exceeded its budget.

    An out-of-order entry can move or retract an alert, so cost is stored per code and day, and each
    batch re-evaluates the affected codes over their full history. The daily totals grow without
    bound, so they are kept in a table rather than Spark's state store. Daily costs and budgets are
    bucketed by code, and each batch reads only the affected buckets.
    """

    name = "budgets"

    def __init__(self, books: Books, folder: str):
        super().__init__(books, folder)
        merge_exprs = [F.sum("labor_cost").alias("labor_cost")]
        self.budgets = BucketedTable(
            self.spark, f"{folder}/budgets", BUDGETS_SCHEMA, CODE
        )
        self.daily_costs = KeyedTable(
            self.spark,
            f"{folder}/daily_costs",
            DAILY_COSTS_SCHEMA,
            [CODE, "day"],
            merge_exprs,
            CODE,
        )
        self.overruns = KeyedTable(
            self.spark, f"{folder}/overruns", OVERRUNS_SCHEMA, [CODE], bucket_by=CODE
        )

    def start(
        self, files_per_batch: int = FILES_PER_BATCH, **trigger
    ) -> StreamingQuery:
        if not self.budgets.batches():
            self.budgets.append(
                labor_budgets(self.books.projects(status=False)).filter("budget > 0"),
                INITIAL_LOAD_BATCH,
            )
        return super().start(files_per_batch, **trigger)

    def changes(self, stream_df: DataFrame) -> DataFrame:
        with_rates_df = with_pay_rates(stream_df, self.books.salaries)
        return with_rates_df.select(
            CODE,
            utc_day("received_at").alias("day"),
            "hours",
            "annual_salary",
            "hours_per_year",
        )

    def store(self, batch_df: DataFrame, batch: str) -> None:
        self.daily_costs.upsert(
            batch_df.groupBy(CODE, "day").agg(sum_labor_cost().alias("labor_cost")),
            batch,
        )
        codes_df = self.daily_costs.changes.read_batch(batch).select(CODE).distinct()
        buckets = get_affected_buckets(codes_df, CODE)
        affected_costs_df = self.daily_costs.read(buckets).join(
            self.budgets.read(buckets).join(codes_df, CODE), CODE
        )
        cumulative_cost = F.sum("labor_cost").over(
            Window.partitionBy("project_code").orderBy("day")
        )
        day_over_budget = when(
            round_for_comparison("so_far") > round_for_comparison("budget"), col("day")
        )
        budget_status_df = (
            affected_costs_df.withColumn("so_far", cumulative_cost)
            .groupBy("project_code", "budget")
            .agg(
                F.min(day_over_budget).alias("overrun_date"),
                min_by("so_far", day_over_budget).alias("cost_at_overrun"),
                F.sum("labor_cost").alias("final_labor_cost"),
            )
        )
        self.overruns.upsert(budget_status_df, batch)

    def read(self) -> DataFrame:
        return self.overruns.read().filter(col("overrun_date").isNotNull())
