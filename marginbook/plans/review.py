"""Build timeline tables and a monthly summary from the snapshot history."""

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from marginbook.functions.arithmetic import total
from marginbook.functions.dates import month_start
from marginbook.operators import timeline
from marginbook.session import run_concurrently
from marginbook.sources.sinks import write_table

MONEY_COLUMNS = ("total_revenue", "total_profit", "total_loss")


def write_review(
    snapshots: DataFrame,
    alerts: DataFrame,
    baseline_date: date,
    as_of_date: date,
    folder: str,
) -> DataFrame:
    """Write the timelines, the portfolio on ``as_of_date`` and its changes since ``baseline_date``.

    Also write and return the monthly summary.
    """
    timelines = {
        "snapshot_trends": timeline.monthly_trends(snapshots),
        "status_history": timeline.status_spells(snapshots),
        "persistent_losses": timeline.loss_streaks(snapshots),
        "snapshot_as_of": timeline.as_of(snapshots, as_of_date),
        "snapshot_changes": timeline.changes(snapshots, baseline_date, as_of_date),
    }
    writes = [
        partial(write_table, df, f"{folder}/{name}") for name, df in timelines.items()
    ]
    trends, status_history, loss_streaks, *_ = run_concurrently(
        snapshots.sparkSession, writes
    )
    write_table(
        timeline.status_transitions(status_history), f"{folder}/status_transitions"
    )

    def to_count_rows(df: DataFrame, date_column: str, count_column: str) -> DataFrame:
        return df.select(
            month_start(date_column).alias("month_start"), lit(1).alias(count_column)
        )

    metric_dfs = [
        to_count_rows(snapshots, "report_date", "stored_rows"),
        trends.select("month_start", "projects", "total_revenue", "total_profit"),
        to_count_rows(status_history, "valid_from", "status_spells"),
        to_count_rows(loss_streaks, "last_date", "loss_streaks"),
        alerts.selectExpr(
            "month_start",
            "if(alert = 'loss_making_projects', row_count, 0) AS loss_rows",
            "if(alert = 'low_efficiency', row_count, 0) AS low_efficiency_rows",
            "total_loss",
        ),
    ]
    metrics = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), metric_dfs
    )
    column_types = {
        name: "decimal(25,2)" if name in MONEY_COLUMNS else "bigint"
        for name in metrics.columns[1:]
    }
    sum_exprs = (
        total(name).cast(data_type).alias(name)
        for name, data_type in column_types.items()
    )
    return write_table(
        metrics.groupBy("month_start").agg(*sum_exprs), f"{folder}/months"
    )
