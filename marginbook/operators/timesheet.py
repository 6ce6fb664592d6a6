"""Parse raw timesheet rows into typed entries and aggregate them for downstream analyses."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, count, grouping, inline, struct, when

from marginbook.functions.cells import coerce_number, project_code, week_label
from marginbook.settings import PROJECT_TYPES


def clean_entries(
    timesheet: DataFrame, prefixes: Sequence[str] = PROJECT_TYPES
) -> DataFrame:
    """Parse ``hours`` as a number and add ``project_code`` and ``week``.

    No rows are dropped: an entry without a code still counts toward its department, and one without a
    department still counts toward its project's cost.
    """
    return timesheet.withColumns(
        {
            "hours": coerce_number("hours"),
            "project_code": project_code("project_text", prefixes),
            "week": week_label("date_text"),
        }
    )


def with_pushdown_barrier(df: DataFrame, *columns: str) -> DataFrame:
    """Block predicate pushdown on the given columns without changing the rows.

    Pushed down to the raw cells, a filter such as ``project_code IS NOT NULL`` prunes nothing, repeats
    the regex match twice per entry, and prevents two consumers of an aggregate from sharing a scan.
    The optimizer cannot push filters through a generator, so the columns go through a single-row one.
    """
    other_cols = [column for column in df.columns if column not in columns]
    return df.select(inline(array(struct(*columns))), *other_cols)


def tally(entries: DataFrame, *keys: str) -> DataFrame:
    """Aggregate ``entries``, ``hours`` and non-null ``tasks`` by the given keys, including null keys.

    Entries are partially aggregated before the shuffle, so a skewed project or department
    costs no more to process than any other.
    """
    totals = entries.groupBy(*keys).agg(*_entry_aggregates())
    # Exclude tasks from the barrier so that the task text, the bulk of a timesheet, is pruned when unused.
    return with_pushdown_barrier(totals, *keys, "entries", "hours")


def bookings(entries: DataFrame, scope_cols: Sequence[str] = ()) -> DataFrame:
    """Aggregate entries by project code and department, as the basis for both project and department totals.

    ``scope_cols`` lists additional grouping columns, such as the workbook.
    """
    return tally(entries, *scope_cols, "project_code", "department")


def aggregate_entries_by_code(
    entries: DataFrame, *keys: str, alone: Sequence[str] = ()
) -> DataFrame:
    """Aggregate entries in one scan, by project code paired with each of ``keys`` and by each key in ``alone``.

    ``tallied_by`` holds the name of the key that identifies each row's grouping set.
    """
    grouping_sets = [["project_code", key] for key in keys] + [[key] for key in alone]
    grouped = entries.groupingSets(grouping_sets, "project_code", *keys, *alone)
    grouping_key = coalesce(*(when(grouping(key) == 0, key) for key in (*keys, *alone)))
    return grouped.agg(grouping_key.alias("tallied_by"), *_entry_aggregates())


def _entry_aggregates() -> list[Column]:
    return [
        count("*").alias("entries"),
        F.sum("hours").alias("hours"),
        count("task").alias("tasks"),
    ]
