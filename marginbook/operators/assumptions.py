"""Sensitivity of reported profit to its assumptions: zero overhead, listed salaries and imputed amounts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, lit, when

from marginbook.functions.arithmetic import round_for_comparison, share, total
from marginbook.operators.costing import with_labor_cost, with_profit, with_workload
from marginbook.operators.portfolio import profit_totals
from marginbook.operators.quality import with_registration

PAY_CHANGES = (-20, -10, 0, 10, 20, 50)


def _has_positive_hours() -> Column:
    return round_for_comparison("hours") > 0


def overhead_rates(
    bookings: DataFrame, salaries: DataFrame, projects: DataFrame
) -> DataFrame:
    """Compute each department's overhead rate per hour booked on registered projects.

    A department's ``overhead`` is the cost of its uncoded and unregistered work. Overhead from departments
    with no project hours, such as the back office, is allocated across all other departments' project hours.
    """
    is_registered = col("registered")
    department_totals = (
        with_registration(with_labor_cost(bookings, salaries), projects)
        .groupBy("department")
        .agg(
            F.sum(when(is_registered & _has_positive_hours(), col("hours"))).alias(
                "project_hours"
            ),
            total(when(~is_registered, col("labor_cost"))).alias("overhead"),
        )
    )
    hours = col("project_hours")
    overhead = col("overhead")
    window = Window.partitionBy()
    shared_rate = F.sum(when(hours.isNull(), overhead).otherwise(0.0)).over(
        window
    ) / F.sum(hours).over(window)
    return department_totals.withColumn("overhead_rate", overhead / hours + shared_rate)


def with_overhead(
    financials: DataFrame, bookings: DataFrame, rates: DataFrame
) -> DataFrame:
    """Add each project's ``overhead_cost`` and resulting ``loaded_profit``, using rates from ``overhead_rates``.

    As with labor cost, every row with a duplicate project code is charged that code's full overhead.
    """
    department_rates = rates.selectExpr(
        "department AS rated_department", "overhead_rate"
    )
    overhead_by_code = (
        bookings.filter(_has_positive_hours())
        .join(department_rates, col("department").eqNullSafe(col("rated_department")))
        .groupBy("project_code")
        .agg(F.sum(col("hours") * col("overhead_rate")).alias("overhead_cost"))
    )
    return with_workload(financials, overhead_by_code).withColumn(
        "loaded_profit", col("profit") - col("overhead_cost")
    )


def salary_sensitivity(
    financials: DataFrame, pay_changes: Sequence[int] = PAY_CHANGES
) -> DataFrame:
    """Compute totals and loss counts by project type for each percentage ``pay_change`` to all salaries."""
    scenarios = financials.withColumn(
        "pay_change", explode(lit(sorted(set(pay_changes))))
    )
    adjusted = scenarios.withColumn(
        "labor_cost", col("labor_cost") * (1 + col("pay_change") / 100)
    )
    return (
        with_profit(adjusted)
        .groupBy("project_type", "pay_change")
        .agg(
            F.sum("labor_cost").alias("labor_cost"),
            *profit_totals(),
            count_if(col("profit") < 0).alias("loss_making_count"),
        )
    )


def imputation_impact(imputed_financials: DataFrame) -> DataFrame:
    """Aggregate financials by project type and imputation flags, with each group's share of revenue and profit."""
    totals = imputed_financials.groupBy(
        "project_type", "price_imputed", "cost_imputed"
    ).agg(count("*").alias("project_count"), *profit_totals())
    shares = {"revenue_share": "total_revenue", "profit_share": "total_profit"}
    window = Window.partitionBy()
    return totals.withColumns(
        {
            name: share(column, F.sum(column).over(window))
            for name, column in shares.items()
        }
    )
