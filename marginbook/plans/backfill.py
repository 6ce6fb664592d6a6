"""Backfill historical project snapshots from the entries received as of each date."""

from collections.abc import Iterable, Mapping
from datetime import date, timedelta

from pyspark.sql.functions import col, when

from marginbook.functions.arithmetic import sum_hours
from marginbook.functions.dates import Period, utc_day
from marginbook.operators.costing import (
    sum_labor_cost,
    compute_project_financials,
    with_pay_rates,
    with_workload,
)
from marginbook.operators.ranking import with_serial
from marginbook.operators.timesheet import with_pushdown_barrier
from marginbook.plans.books import Books
from marginbook.settings import REGISTER_ORDER
from marginbook.sources.history import Batch, DatedTable
from marginbook.sources.scratch import materialize


def month_ends(period: Period) -> list[date]:
    """Return the month-end dates within the period."""
    days = (
        period.start + timedelta(offset)
        for offset in range((period.end - period.start).days + 1)
    )
    return [day for day in days if (day + timedelta(1)).day == 1]


def backfill_snapshots(
    books: Books, snapshots: DatedTable, report_dates: Iterable[date]
) -> None:
    """Write a snapshot based on the current registers for each date that has not been backfilled yet.

    Each date is a separate batch, so an interrupted run keeps the dates it completed.
    """
    committed = snapshots.batches()
    if pending := {
        day: _batch_name(day)
        for day in sorted(report_dates)
        if _batch_name(day) not in committed
    }:
        snapshots.append_all(snapshot_batches(books, pending))


def snapshot_batches(books: Books, names: Mapping[date, str]) -> list[Batch]:
    """Build one named batch of project financials per date, from the entries received as of that date.

    All dates share a single timesheet scan and join, with an hours column and a cost column per date.
    """
    entries = with_pushdown_barrier(
        books.entries.withColumn("day", utc_day("received_at")),
        "project_code",
        "hours",
        "day",
    )
    agg_exprs = []
    for index, day in enumerate(names):
        hours_as_of = when(col("day") <= day, col("hours"))
        agg_exprs += [
            sum_hours(hours_as_of).alias(f"hours_{index}"),
            sum_labor_cost(hours_as_of).alias(f"cost_{index}"),
        ]
    workload = (
        with_pay_rates(entries, books.salaries).groupBy("project_code").agg(*agg_exprs)
    )
    projects = materialize(
        with_serial(with_workload(books.projects(), workload), REGISTER_ORDER)
    )

    def build_batch(index: int, day: date) -> Batch:
        snapshot = projects.withColumnsRenamed(
            {f"hours_{index}": "total_hours", f"cost_{index}": "labor_cost"}
        )
        return Batch(names[day], day, compute_project_financials(snapshot))

    return [build_batch(index, day) for index, day in enumerate(names)]


def _batch_name(day: date) -> str:
    return f"backfill-{day}"
