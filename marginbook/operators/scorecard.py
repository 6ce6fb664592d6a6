"""Scorecard comparing loaded workbooks, each evaluated only on its own entries and projects."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, min_by, struct

from marginbook.functions.arithmetic import sum_hours
from marginbook.operators.costing import (
    sum_labor_cost,
    project_financials,
    with_pay_rates,
)
from marginbook.operators.portfolio import profit_totals, success_rate
from marginbook.operators.ranking import number_rows
from marginbook.operators.timesheet import with_pushdown_barrier
from marginbook.settings import REGISTER_ORDER
from marginbook.sources.scratch import materialize

WORKBOOK_KEYS = ("source_file",)
RANK_DECIMAL_PLACES = 4


def workbook_scorecard(
    entries: DataFrame,
    register_rows: DataFrame,
    projects: DataFrame,
    salaries: DataFrame,
) -> DataFrame:
    """Return hours, profit, success rate and most profitable project per non-empty workbook, ranked by profit."""
    totals = (
        with_pay_rates(entries, salaries)
        .groupBy(*WORKBOOK_KEYS, "project_code")
        .agg(
            count("*").alias("entries"),
            sum_hours("hours").alias("total_hours"),
            sum_labor_cost().alias("labor_cost"),
        )
    )
    code_totals = with_pushdown_barrier(totals, *totals.columns)
    financials = project_financials(projects, code_totals, WORKBOOK_KEYS)
    timesheet_metrics = (
        code_totals.unionByName(
            register_rows.select(*WORKBOOK_KEYS), allowMissingColumns=True
        )
        .groupBy(*WORKBOOK_KEYS)
        .agg(
            F.sum("entries").alias("entries"),
            F.sum("total_hours").alias("booked_hours"),
        )
    )
    project_metrics = financials.groupBy(*WORKBOOK_KEYS).agg(
        count("*").alias("project_count"),
        count_if(col("profit") < 0).alias("loss_count"),
        F.sum("total_hours").alias("project_hours"),
        *profit_totals(),
        success_rate(),
        min_by("project_code", struct(-col("profit"), *REGISTER_ORDER)).alias(
            "top_code"
        ),
    )
    scorecard = materialize(
        timesheet_metrics.join(
            project_metrics.drop("total_cost"), list(WORKBOOK_KEYS), "left"
        ).fillna(0)
    )
    return number_rows(
        scorecard,
        [F.round("total_profit", RANK_DECIMAL_PLACES).desc(), *WORKBOOK_KEYS],
        "profit_rank",
    )
