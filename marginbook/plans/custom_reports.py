"""Separate reports for each project type, status and department."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    create_map,
    explode,
    lit,
    md5,
    when,
)

from marginbook.functions.arithmetic import total
from marginbook.operators.joins import lookup_join
from marginbook.plans.books import Books
from marginbook.plans.portfolio_job import imputed_financials
from marginbook.sources.scratch import materialize
from marginbook.sources.sinks import write_table

REPORT_KINDS = ("project_type", "status", "department")


def write_custom_reports(
    books: Books, folder: str, kind: str | None = None, subject: str | None = None
) -> DataFrame:
    """Write the reports, optionally filtered by ``kind`` or ``subject``, and return their ``totals``.

    Imputation runs once on the full portfolio, so filtering does not change any values. Each report is
    written to the partition ``projects/report=N``, where N is a hash-based key, because a subject may
    contain characters that are invalid in a directory name. The totals map each key to its exact subject.
    """
    if kind not in (None, *REPORT_KINDS):
        raise ValueError(f"the kind of report must be one of {', '.join(REPORT_KINDS)}")
    df = report_rows(
        materialize(imputed_financials(books.store_bookings())), books.bookings
    )
    for column, filter_value in {"kind": kind, "subject": subject}.items():
        if filter_value is not None:
            df = df.filter(col(column) == filter_value)
    keyed_df = df.withColumn("report", concat_ws("-", "kind", md5("subject")))
    written_df = write_table(
        keyed_df.hint("rebalance", "report"),
        f"{folder}/projects",
        partition_by="report",
    )
    return write_table(report_totals(written_df), f"{folder}/totals")


def report_rows(financials: DataFrame, bookings: DataFrame) -> DataFrame:
    """Expand each project into one row for its type, one for its status, and one per department with bookings on it."""
    labels = explode(
        create_map(lit("project_type"), "project_type", lit("status"), "status")
    )
    by_label = financials.select(labels.alias("kind", "subject"), "*")
    departments = bookings.selectExpr(
        "project_code", "'department' AS kind", "department AS subject"
    ).dropna()
    return by_label.unionByName(
        lookup_join(financials, departments, ["project_code"], "inner")
    )


def report_totals(df: DataFrame) -> DataFrame:
    """Aggregate totals per report, plus revenue and profit excluding projects with an imputed price."""
    is_priced = ~col("price_imputed")
    return df.groupBy("kind", "subject", "report").agg(
        count("*").alias("project_count"),
        count_if(col("price_imputed") | col("cost_imputed")).alias("imputed_count"),
        total("total_hours").alias("total_hours"),
        total("labor_cost").alias("labor_cost"),
        total("contract_price").alias("total_revenue"),
        total("profit").alias("total_profit"),
        total(when(is_priced, col("contract_price"))).alias("priced_revenue"),
        total(when(is_priced, col("profit"))).alias("priced_profit"),
    )
