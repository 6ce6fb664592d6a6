"""Cost forecasts and peer benchmarks for ongoing projects."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from marginbook.operators import forecasts
from marginbook.operators.peers import DEFAULT_NUM_PEERS, peer_benchmark
from marginbook.operators.registers import labor_budgets
from marginbook.plans.books import Source, open_books
from marginbook.queries.common import run_folder
from marginbook.sources.scratch import materialize
from marginbook.sources.sinks import write_table


def project_cost_forecast(
    spark: SparkSession,
    source: Source,
    as_of: date = date(2024, 6, 30),
    output_dir: str | None = None,
) -> DataFrame:
    """Return forecast and actual labor cost for the quarter after ``as_of``, and forecast profit, per registered code.

    Forecasts are written to ``as_of=<date>`` in the output directory, along with the mean errors of the
    model and two naive baselines. Profit is null if no register row for the code has both amounts.
    """
    books = open_books(spark, source)
    budgets = labor_budgets(books.projects(status=False))
    daily_costs = materialize(
        forecasts.daily_costs(books.entries, books.salaries).join(
            budgets, "project_code", "left_semi"
        )
    )
    model = forecasts.fit_cost_model(daily_costs, as_of)
    predictions = forecasts.build_cutoff_features(daily_costs, [as_of]).withColumn(
        "forecast_cost", model.forecast()
    )
    profit = col("budget") - col("cost_to_date") - col("forecast_cost")
    project_forecasts = predictions.join(budgets, "project_code").select(
        "project_code",
        "cost_to_date",
        "recent_cost",
        "actual_cost",
        "forecast_cost",
        profit.alias("forecast_profit"),
    )
    with run_folder(spark, output_dir and f"{output_dir}/as_of={as_of}") as run_dir:
        saved_forecasts = write_table(project_forecasts, f"{run_dir}/tables/forecasts")
        write_table(
            forecasts.forecast_errors(saved_forecasts),
            f"{run_dir}/tables/forecast_errors",
        )
    return saved_forecasts


def project_peer_benchmark(
    spark: SparkSession, source: Source, peers: int = DEFAULT_NUM_PEERS
) -> DataFrame:
    """Compare each complete project's price, margin and profit per hour with its nearest same-type peers by hours."""
    return peer_benchmark(open_books(spark, source).financials(status=False), peers)
