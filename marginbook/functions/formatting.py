"""Locale-independent formatting of numbers and labels for reports."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    format_number,
    length,
    lit,
    struct,
    substring,
    to_json,
    translate,
    when,
)

from marginbook.functions.arithmetic import as_column

CURRENCY_SIGN = "¥"
NOT_AVAILABLE = "n/a"
NAME_WIDTH = 50


def text(*parts: Column | str) -> Column:
    """Concatenate string literals and column values. Return null if any value is null."""
    return concat(
        *(lit(part) if isinstance(part, str) else part.cast("string") for part in parts)
    )


def number(
    value: Column | str, places: int = 0, before: str = "", after: str = ""
) -> Column:
    """Format a number with thousands separators and half-even rounding, or ``n/a`` for null."""
    return coalesce(
        text(before, format_number(value, places), after), lit(NOT_AVAILABLE)
    )


def money(value: Column | str) -> Column:
    """Format a currency amount, such as ``¥-1,234.50``."""
    return number(value, 2, before=CURRENCY_SIGN)


def percent(value: Column | str, places: int = 2) -> Column:
    """Format a percentage, such as ``8.06%``."""
    return number(value, places, after="%")


def truncate_name(name: Column | str, width: int = NAME_WIDTH) -> Column:
    """Truncate a name to ``width`` characters, appending ``...`` if it was longer."""
    name = as_column(name)
    return when(length(name) > width, text(substring(name, 1, width), "...")).otherwise(
        name
    )


def format_status_heading(status: Column | str, project_count: Column | str) -> Column:
    """Format a status heading, such as ``IN PROGRESS PROJECTS (12 projects)``."""
    return text(
        ascii_upper(status), " PROJECTS (", as_column(project_count), " projects)"
    )


def format_alert_line(severity: Column | str, message: Column) -> Column:
    """Prefix a message with its severity, such as ``[HIGH] ...``."""
    return text("[", ascii_upper(severity), "] ", message)


def ascii_upper(value: Column | str) -> Column:
    """Uppercase ASCII letters, leaving all other characters unchanged."""
    return translate(value, "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")


def json_object(*columns: Column | str) -> Column:
    """Serialize the columns as a JSON object, keeping null fields and escaping text only where required."""
    return to_json(struct(*columns), {"ignoreNullFields": "false"})
