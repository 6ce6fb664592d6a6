"""Date expressions and reporting periods, all independent of the session time zone."""

from dataclasses import dataclass
from datetime import date, datetime, timezone

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    date_add,
    date_from_unix_date,
    datediff,
    floor,
    lag,
    lit,
    make_date,
    split,
    trunc,
    unix_seconds,
    when,
)

from marginbook.functions.arithmetic import as_column

SECONDS_PER_DAY = 86_400
LABEL_LOOKBACK_DAYS = 365
MONTH_AND_DAY = r"\A(?:0?[1-9]|1[0-2])/(?:0?[1-9]|[12][0-9]|3[01])\z"


def today() -> date:
    """Return the current date in UTC."""
    return datetime.now(timezone.utc).date()


@dataclass(frozen=True)
class Period:
    """An inclusive range of report dates."""

    start: date
    end: date

    @classmethod
    def of(cls, start: date | None = None, end: date | None = None) -> "Period":
        """Create a period. ``end`` defaults to today, and ``start`` to the first day of the end date's month."""
        end = end or today()
        return cls(start or end.replace(day=1), end)

    def holds(self, date_col: Column | str = "report_date") -> Column:
        """Check whether a date falls within the period."""
        return as_column(date_col).between(self.start, self.end)

    def __str__(self) -> str:
        return f"{self.start} to {self.end}"


def utc_day(timestamp_col: Column | str) -> Column:
    """Convert a timestamp to its UTC date."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp_col) / SECONDS_PER_DAY).cast("int")
    )


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def previous_month_value(value_col: str, group_col: str) -> Column:
    """Return the group's value for the previous month, or null. Expects one row per group and ``month_start``."""
    window = Window.partitionBy(group_col).orderBy("month_start")
    is_consecutive = lag("month_start").over(window) == add_months("month_start", -1)
    return when(is_consecutive, lag(value_col).over(window))


def week_start(date_col: Column | str) -> Column:
    """Return the Monday on or before the date."""
    return trunc(date_col, "week")


def month_and_day(week_label: Column | str) -> Column:
    """Parse a week label into ``[month, day]``, or null if it is not a month and day in ASCII digits."""
    week_label = as_column(week_label)
    return when(
        week_label.rlike(MONTH_AND_DAY), split(week_label, "/").cast("array<int>")
    )


def resolve_month_day(month: Column, day: Column, as_of: Column) -> Column:
    """Return the latest valid date with this month and day in the year ending on ``as_of``, or null if none.

    Week labels have no year, so it must be inferred from the entry's submission date.
    """
    is_previous_year = month * 100 + day > F.month(as_of) * 100 + F.day(as_of)
    year = F.year(as_of) - is_previous_year.cast("int")
    candidate = date_add(make_date(year, month, lit(1)), day - 1)
    is_valid = F.day(candidate) == day
    return when(
        is_valid & (datediff(as_of, candidate) <= LABEL_LOOKBACK_DAYS), candidate
    )
