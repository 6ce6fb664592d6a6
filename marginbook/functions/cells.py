"""Parse project codes, week labels and numbers from manually entered cells."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit, regexp_substr

from marginbook.settings import PROJECT_TYPES

# Patterns for a project code after its prefix, and for a week label. Both match any Unicode script.
CODE_BODY = r"\p{Nd}[-\p{L}\p{N}_]*"
WEEK_LABEL = r"\p{Nd}+/\p{Nd}+"
# A plain decimal in ASCII. A bare cast would also accept "8d", "2f" and "NaN".
PLAIN_NUMBER = r"\A\s*[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?\s*\z"


def project_code(text: Column | str, prefixes: Sequence[str] = PROJECT_TYPES) -> Column:
    """Extract the first project code: a prefix, a digit, then any letters, numbers, ``_`` or ``-``.

    Return null if there is no match. A name typed directly after the code is included in the match.
    """
    prefix_pattern = "|".join(re.escape(prefix) for prefix in prefixes)
    return regexp_substr(text, lit(f"(?:{prefix_pattern}){CODE_BODY}"))


def week_label(text: Column | str) -> Column:
    """Extract the first ``digits/digits`` verbatim from a date range such as ``7/1-7/7``, or null if absent."""
    return regexp_substr(text, lit(WEEK_LABEL))


def parse_number(column: str) -> Column:
    """Parse a string column as a finite double, returning null for any other value."""
    number_sql = f"double(if(`{column}` RLIKE r'{PLAIN_NUMBER}', `{column}`, NULL))"
    return expr(f"nullif(nullif({number_sql}, double('inf')), double('-inf'))")


def coerce_number(column: str) -> Column:
    """Parse a string column as a double, defaulting to 0 for blank or invalid values."""
    return coalesce(parse_number(column), lit(0.0))
