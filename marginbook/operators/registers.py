"""Transform raw register rows into project records.

A project is a register row with a project code. Codes are not unique; each row is a separate project.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, create_map, lit, min_by, struct, when

from marginbook.functions.cells import coerce_number
from marginbook.operators.joins import disable_broadcast_if_large
from marginbook.operators.ranking import Order, number_rows_per_group
from marginbook.settings import REGISTER_ORDER, STATUS_BY_COLOR, UNKNOWN
from marginbook.sources.schemas import REGISTER_CELLS, SHEET_POSITION

AMOUNT_COLUMNS = ("contract_price", "purchase_cost")


def number_sheet_rows(
    register: DataFrame, order_by: Order, output_col: str = "row_no"
) -> DataFrame:
    """Add 1-based row numbers per file, for registers that have a sort order but no row numbers.

    Call this before filtering, because a project's status is looked up by row number.
    """
    return number_rows_per_group(register, ["source_file"], order_by, output_col)


def conform_register(
    register: DataFrame,
    project_type: str,
    max_row_no: int | None = None,
    scope_cols: Sequence[str] = (),
) -> DataFrame:
    """Add the project type and select the four register columns, for rows up to ``max_row_no`` if given."""
    if max_row_no is not None:
        register = register.filter(col("row_no") <= max_row_no)
    return register.select(
        *scope_cols,
        lit(project_type).alias("project_type"),
        *SHEET_POSITION,
        *REGISTER_CELLS
    )


def drop_uncoded(register: DataFrame) -> DataFrame:
    """Drop rows with a null project code (headings, subtotals and leads). Codes are not validated or trimmed."""
    return register.filter(col("project_code").isNotNull())


def parse_amounts(register: DataFrame) -> DataFrame:
    """Parse ``contract_price`` and ``purchase_cost`` as numbers."""
    return register.withColumns(
        {column: coerce_number(column) for column in AMOUNT_COLUMNS}
    )


def clean_register(register: DataFrame) -> DataFrame:
    """Drop rows without a project code from a conformed register and parse its amounts."""
    return parse_amounts(drop_uncoded(register))


def with_status(
    projects: DataFrame,
    row_colors: DataFrame,
    status_by_color: Mapping[str, str] = STATUS_BY_COLOR,
) -> DataFrame:
    """Join each row's ``color`` by sheet position and map it to a ``status``.

    ``row_colors`` grows with the registers, so it is counted eagerly and broadcast only if it is small.
    """
    status = create_map(*map(lit, chain.from_iterable(status_by_color.items())))[
        col("color")
    ]
    joined = projects.join(
        disable_broadcast_if_large(row_colors), list(SHEET_POSITION), "left"
    )
    return joined.select(*projects.columns, "color", status.alias("status")).fillna(
        UNKNOWN, ["color", "status"]
    )


def with_unknown_status(projects: DataFrame) -> DataFrame:
    """Add a null ``color`` and an unknown ``status``, for a register without row colors."""
    return projects.withColumns(
        {"color": lit(None).cast("string"), "status": lit(UNKNOWN)}
    )


def combine_registers(*registers: DataFrame) -> DataFrame:
    """Union the registers by column name."""
    return reduce(DataFrame.unionByName, registers)


def is_complete() -> Column:
    """Return a predicate for projects that have both amounts. Zero and negative amounts count as missing."""
    return (col("contract_price") > 0) & (col("purchase_cost") > 0)


def count_rows_per_code(projects: DataFrame) -> DataFrame:
    """Count the rows per project code as ``register_rows``."""
    return projects.groupBy("project_code").agg(count("*").alias("register_rows"))


def deduplicate_by_code(projects: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate by project code, keeping the given columns of the first row in register order."""
    first_row = min_by(struct(*columns), struct(*REGISTER_ORDER))
    return (
        projects.groupBy("project_code")
        .agg(first_row.alias("first"))
        .select("project_code", "first.*")
    )


def labor_budgets(projects: DataFrame) -> DataFrame:
    """Compute each code's ``budget``: price minus purchase cost of its first complete row, or null if it has none."""
    budget = col("contract_price") - col("purchase_cost")
    sort_key_if_complete = when(is_complete(), struct(*REGISTER_ORDER))
    return projects.groupBy("project_code").agg(
        min_by(budget, sort_key_if_complete).alias("budget")
    )
