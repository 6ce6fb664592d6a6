"""Ratio, clipping, sum and rounding expressions that handle zero divisors and empty input."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    rint,
    try_divide,
    when,
)

COMPARISON_PLACES = 6
HOUR_PLACES = 9


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def safe_divide(dividend: Column | str, divisor: Column | str) -> Column:
    """Return the quotient if the divisor is positive, otherwise 0."""
    divisor = as_column(divisor)
    return when(divisor > 0, as_column(dividend) / divisor).otherwise(0.0)


def safe_percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio as a percentage if the denominator is positive, otherwise 0."""
    return safe_divide(as_column(numerator) * 100.0, denominator)


def share(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio as a percentage, or null if the denominator is 0."""
    return try_divide(as_column(numerator) * 100.0, denominator)


def clip(value: Column | str, low: float, high: float) -> Column:
    """Clip the value to ``[low, high]``, preserving nulls."""
    value = as_column(value)
    return when(value < low, low).when(value > high, high).otherwise(value)


def round_half_even(value: Column | str, places: int) -> Column:
    """Round a double as NumPy does: scale it, round half to even, and scale back."""
    scale = 10.0**places
    return rint(as_column(value) * scale) / scale


def round_for_comparison(value: Column | str) -> Column:
    """Round a value for ranking, so that floating-point summation error does not break ties."""
    return F.round(value, COMPARISON_PLACES)


def to_fixed_point(column: str, decimal_type: str) -> Column:
    """Convert a double to a decimal with scale 2, rounding half away from zero. Raise an error on overflow.

    Values that round to a tie at six decimal places are treated as ties, since doubles cannot represent
    most ties exactly. Cents are computed directly, because a cast would convert through a string.
    """
    error_sql = f"raise_error('{column} does not fit {decimal_type}: ' || `{column}`)"
    return expr(
        f"if(`{column}` IS NULL, NULL, coalesce({_fixed_point_sql(column, decimal_type)}, {error_sql}))"
    )


def fits(column: str, decimal_type: str) -> Column:
    """Check whether ``to_fixed_point`` can convert the value without an error."""
    return expr(
        f"`{column}` IS NULL OR {_fixed_point_sql(column, decimal_type)} IS NOT NULL"
    )


def _fixed_point_sql(column: str, decimal_type: str) -> str:
    cents = f"try_cast(`{column}` * 100 + signum(`{column}`) * 0.50005D AS bigint)"
    return f"try_cast({cents} * 0.01 AS {decimal_type})"


def total(value: Column | str) -> Column:
    """Sum the values, returning 0 for empty or all-null input."""
    return coalesce(F.sum(value), lit(0))


def sum_hours(hours: Column | str) -> Column:
    """Sum hours and round the result to remove floating-point error.

    Entries and their reversals must cancel to exactly 0. Otherwise a project would have 1e-16
    hours, and its profit per hour would be an extreme outlier in the portfolio.
    """
    return F.round(total(hours), HOUR_PLACES)


def decimal_mean(column: str) -> Column:
    """Compute the mean of a decimal column with scale 2, at much higher precision than ``avg``."""
    exact_sum = F.sum(col(column).cast("decimal(15,2)"))
    return try_divide(exact_sum, count(column))
