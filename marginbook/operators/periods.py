"""Compute totals and alerts over stored snapshots, and audit the report log.

Rows are not deduplicated, so two runs in a period double its revenue but not its distinct
project count. For metrics that count each project once, see ``timeline``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    avg,
    coalesce,
    col,
    count_distinct,
    count_if,
    desc_nulls_last,
    from_json,
    inline,
    json_array_length,
    lit,
    max_by,
    row_number,
    struct,
    when,
)

from marginbook.functions.arithmetic import decimal_mean, total
from marginbook.functions.dates import previous_month_value, month_start
from marginbook.functions.formatting import text
from marginbook.operators.portfolio import filter_known_status, portfolio_slice
from marginbook.operators.ranking import top_rows

LOW_EFFICIENCY_THRESHOLD = 100
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def period_summary(snapshots: DataFrame) -> DataFrame:
    """Return one row with the distinct project count, totals and mean margin; zeros for empty input."""
    return snapshots.agg(
        count_distinct("project_code").alias("total_projects"),
        total("contract_price").alias("total_revenue"),
        total("total_cost").alias("total_cost"),
        total("profit").alias("total_profit"),
        total("total_hours").cast("decimal(25,2)").alias("total_hours"),
        coalesce(decimal_mean("profit_margin"), lit(0)).alias("mean_margin"),
    )


def period_by_type(snapshots: DataFrame) -> DataFrame:
    """Return the row count, profit and mean margin per project type, including the null type."""
    return snapshots.groupBy("project_type").agg(
        F.count("*").alias("count"),
        F.sum("profit").alias("total_profit"),
        decimal_mean("profit_margin").cast("double").alias("mean_margin"),
    )


def period_by_status(snapshots: DataFrame) -> DataFrame:
    """Return the row count and mean margin for each known GS status."""
    return (
        filter_known_status(portfolio_slice(snapshots, project_type="GS"))
        .groupBy("status")
        .agg(
            F.count("*").alias("count"),
            decimal_mean("profit_margin").cast("double").alias("mean_margin"),
        )
    )


def totals_by_date(snapshots: DataFrame) -> DataFrame:
    """Return row and distinct project counts, revenue and profit per report date, to expose duplicate runs."""
    return snapshots.groupBy("report_date").agg(
        F.count("*").alias("row_count"),
        count_distinct("project_code").alias("project_count"),
        total("contract_price").alias("total_revenue"),
        total("profit").alias("total_profit"),
    )


def progress_by_date(snapshots: DataFrame) -> DataFrame:
    """Count active and loss-making projects and sum hours, labor cost and profit per report date and type."""
    return snapshots.groupBy("report_date", "project_type").agg(
        F.count("*").alias("row_count"),
        count_if(col("total_hours") > 0).alias("active_count"),
        count_if(col("profit") < 0).alias("loss_count"),
        F.sum("total_hours").cast("decimal(25,2)").alias("total_hours"),
        F.sum("labor_cost").alias("labor_cost"),
        F.sum("profit").alias("total_profit"),
    )


def alerts(
    snapshots: DataFrame,
    by: Sequence[str] = (),
    efficiency_threshold: float = LOW_EFFICIENCY_THRESHOLD,
) -> DataFrame:
    """Return each triggered alert with its row count and, for the loss alert, the total loss.

    Both rules are evaluated in a single scan. Also supports streaming DataFrames.
    """
    is_inefficient = (col("efficiency_score") < efficiency_threshold) & (
        col("total_hours") > 0
    )
    rules = [
        ("loss_making_projects", "high", col("profit") < 0, col("profit")),
        ("low_efficiency", "medium", is_inefficient, lit(None)),
    ]
    checks = (
        struct(
            lit(position).alias("position"),
            lit(alert).alias("alert"),
            lit(severity).alias("severity"),
            condition.alias("raised"),
            loss.alias("loss"),
        )
        for position, (alert, severity, condition, loss) in enumerate(rules, start=1)
    )
    return (
        snapshots.select(*by, inline(array(*checks)))
        .filter("raised")
        .groupBy(*by, "position", "alert", "severity")
        .agg(F.count("*").alias("row_count"), F.abs(F.sum("loss")).alias("total_loss"))
    )


def _department_totals(snapshots: DataFrame, *by: Column) -> DataFrame:
    return snapshots.groupBy(*by, "department").agg(
        F.sum("total_hours").cast("decimal(25,2)").alias("total_hours"),
        F.sum("total_labor_cost").alias("total_labor_cost"),
        avg("num_projects").alias("mean_projects"),
    )


def _order_by_hours_desc() -> list[Column]:
    return [desc_nulls_last("total_hours"), asc("department")]


def top_departments(snapshots: DataFrame, count: int = 10) -> DataFrame:
    """Return the top departments by total hours in the given department snapshots."""
    return top_rows(_department_totals(snapshots), _order_by_hours_desc(), count)


def department_month_ranks(snapshots: DataFrame) -> DataFrame:
    """Return each department's monthly totals, rank by hours and rank in the previous month."""
    monthly_totals = _department_totals(
        snapshots, month_start("report_date").alias("month_start")
    )
    position = row_number().over(
        Window.partitionBy("month_start").orderBy(*_order_by_hours_desc())
    )
    ranked = monthly_totals.withColumn("position", position)
    return ranked.withColumn(
        "previous_position", previous_month_value("position", "department")
    )


def extract_json_number(json_column: str, field: str) -> Column:
    """Extract a top-level numeric field from a JSON object; null if the JSON is malformed or has no such number."""
    # from_json ignores anything after the first value and returns partial results for malformed input.
    # Parsing the text as a single-element array rejects both cases.
    is_single_value = json_array_length(text("[", col(json_column), "]")) == 1
    return when(
        is_single_value,
        from_json(json_column, f"{field} double", STRICT_JSON_OPTIONS)[field],
    )


def audit_report_log(report_log: DataFrame) -> DataFrame:
    """Summarize report counts, distinct files and reported profits per report type and month."""
    profit = col("profit")
    return (
        report_log.dropna(subset=["report_type", "report_date"])
        .withColumn("profit", extract_json_number("summary", "total_profit"))
        .groupBy("report_type", month_start("report_date").alias("month_start"))
        .agg(
            F.count("*").alias("reports"),
            count_distinct("file_path").alias("files"),
            count_if(profit.isNull()).alias("without_profit"),
            F.min(profit).alias("min_profit"),
            F.max(profit).alias("max_profit"),
            max_by(
                profit, when(profit.isNotNull(), struct("report_date", "log_id"))
            ).alias("latest_profit"),
        )
    )
